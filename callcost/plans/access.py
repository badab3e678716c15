"""Ad-hoc SQL over the layer tables by name."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from callcost.config import Layers


def run_sql(spark: SparkSession, text: str, layers: Layers, args: dict[str, Any] | None = None) -> DataFrame:
    """Run a SQL statement (CTEs included) over the layer tables.

    ``{raw}``, ``{silver}`` and ``{gold}`` in the text name the layer databases, so the same
    statement runs against any deployment; values go through ``args`` as named parameter
    markers (``:name``), never by string formatting.
    """
    for layer in ("raw", "silver", "gold"):
        text = text.replace(f"{{{layer}}}", f"`{getattr(layers, layer)}`")
    return spark.sql(text, args or None)
