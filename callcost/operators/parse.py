"""Typed parsing of JSON text columns and flattening of parsed arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from callcost.functions.json_paths import STANDARD_JSON, is_json

def parse_json_array(col: str | Column, element_type: DataType) -> Column:
    """Parse a document into a typed array.

    Permissive: a bare object reads as a one-element array, a value of the wrong type reads as
    NULL and keeps its element, a JSON null element is an all-NULL element, and text that is
    not JSON or an array holding a scalar gives a NULL array. NaN and Infinity are not JSON
    numbers: unquoted they make the text invalid, quoted they read as NULL.
    """
    from pyspark.sql.types import ArrayType

    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_json(c), F.from_json(c, ArrayType(element_type), STANDARD_JSON))


def explode_records(
    df: DataFrame,
    array_col: str,
    renames: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per array element with its fields renamed, repeating the ``keep`` columns.

    An empty or NULL array gives no row (plain ``explode``, not the outer form).
    """
    exploded = df.select(F.explode(F.col(array_col)).alias("_element"), *keep)
    return exploded.select(
        *[F.col("_element").getField(src).alias(dst) for src, dst in renames.items()],
        *keep,
    )


def finite_or_null(col: str | Column) -> Column:
    """The value unless it is NaN or infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
