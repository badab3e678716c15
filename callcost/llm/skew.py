"""Joins and row counts that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that the rows of one key are split into.
PARTS = 16


def join_hot(rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str], how: str = "inner",
             parts: int = PARTS) -> DataFrame:
    """Join ``rows`` to a small ``lookup``, the rows of each key dealt over ``parts`` tasks.

    ``lookup`` is repeated for each part, so it should have far fewer rows. The part follows from the
    columns ``spread_by``, never from chance, so a task that is run again gives the same rows.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(parts)).cast("int"))
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*on, "_part"], how).drop("_part")


def repeat_rows(rows: DataFrame, times: str, at_once: int = 10_000) -> DataFrame:
    """Each row as often as its column ``times`` says, in steps so that no row makes a large array."""
    steps = rows.withColumn("_step", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / at_once))))
    left = F.least(F.lit(at_once), F.col(times) - F.col("_step") * at_once)
    return steps.withColumn("_copy", F.explode(F.sequence(F.lit(1), left.cast("int")))).drop("_step", "_copy", times)
