"""Last write wins per key.

The planning exports are loaded file by file and row by row, and a later row
with the same key replaces an earlier one.  ``keep_last`` reproduces that with
an aggregate instead of a window: ``max_by`` over a struct is a partial
aggregate, so each map task already reduces its rows per key before the
shuffle, and a key repeated many times never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.withColumn("__order", F.struct(*order_cols))
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("__order")).alias("__row")
    out = ordered.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col("__row").getField(c).alias(c) for c in rest]).select(
        *df.columns
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.withColumn("__order", F.struct(*order_cols))
    winner = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col("__order")).alias("__row")
    out = ordered.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col("__row").getField(c).alias(c) for c in rest]).select(
        *df.columns
    )
