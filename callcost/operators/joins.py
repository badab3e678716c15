"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor instead of shuffled.
DEFAULT_BROADCAST_ROWS = 100_000
# Largest optimizer size estimate accepted without counting: the estimate of a file scan is its
# stored (compressed) size, so this keeps the in-memory copy well under executor memory.
DEFAULT_BROADCAST_ESTIMATE_BYTES = 8 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for ``df`` (the statistic automatic broadcasts use)."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_bounded(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_estimate_bytes: int = DEFAULT_BROADCAST_ESTIMATE_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is bounded.

    A small optimizer estimate (a dimension table stored in a few kilobytes) is accepted as it
    is; otherwise the rows are counted, reading at most ``max_rows + 1``. Past the bound the
    join falls back to a shuffle (and adaptive execution may still pick a broadcast from
    runtime sizes). Meant for stored dimension tables: on a side derived from large inputs the
    count would compute that side an extra time, so such joins are left to adaptive execution.
    """
    estimate = estimated_size_bytes(df)
    if estimate is not None and estimate <= max_estimate_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def full_outer_by_key(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, key: str
) -> DataFrame:
    """Full outer equi-join keeping rows of both sides, with one coalesced key column."""
    joined = left.alias("l").join(
        right.alias("r"), F.col(f"l.{left_key}") == F.col(f"r.{right_key}"), "full_outer"
    )
    others_l = [F.col(f"l.{c}") for c in left.columns if c != left_key]
    others_r = [F.col(f"r.{c}") for c in right.columns if c != right_key]
    return joined.select(
        F.coalesce(F.col(f"l.{left_key}"), F.col(f"r.{right_key}")).alias(key),
        *others_l,
        *others_r,
    )


def ratio_when_positive(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is above 0, else NULL. No rounding."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den > 0, num / den)
