"""Backward as-of lookup by position within a partition key.

Record files are stateful: a record is governed by the latest header record
above it (a section header, a stop list, a timing pattern).  Doing that with a
window over the whole file would put every line of a file into one task, and
one line file may hold a large share of all rows.  Instead the few header
records are turned into intervals ``[start, next_start)`` and the many body
records are joined to them with an equality on the key plus a range
condition.  The header side is small; adaptive execution broadcasts it once
its measured size is below the broadcast threshold.

Otherwise both sides meet in a shuffle by key.  Trips of a very large line file
are dealt to several blocks first, and the header records stand in each of them
(see ``railyard.plans.timetable``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# About how many lines of a line file are handled together, where a file has more.
LINES_IN_BLOCK = 20_000


def intervals(marks: DataFrame, keys: Sequence[str], pos: str, start: str, end: str) -> DataFrame:
    """Give each mark the position of the next mark with the same key."""
    w = Window.partitionBy(*keys).orderBy(F.col(pos))
    return marks.withColumnRenamed(pos, start).withColumn(end, F.lead(start).over(w.orderBy(start)))


def asof_join(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    row_pos: str,
    mark_pos: str,
    how: str = "left",
) -> DataFrame:
    """Attach to every row the latest mark strictly above it with equal keys.

    ``marks`` carries ``keys``, ``mark_pos`` and payload columns.  The result
    has the columns of ``rows`` plus ``mark_pos`` and the payload columns
    (NULL for an outer join without a mark).
    """
    return interval_join(rows, intervals(marks, keys, mark_pos, "__start", "__end"), keys, row_pos, how).withColumnRenamed("__start", mark_pos)


def interval_join(
    rows: DataFrame,
    iv: DataFrame,
    keys: Sequence[str],
    row_pos: str,
    how: str = "left",
) -> DataFrame:
    """Attach to every row the interval with equal keys that its position lies inside, both ends excluded.

    ``iv`` has its ends in ``__start`` and ``__end``, the latter NULL where the
    interval has none.  ``__start`` and the payload follow the columns of ``rows``.
    """
    keys = list(keys)
    payload = [c for c in iv.columns if c not in keys and c not in ("__start", "__end")]
    renamed = iv
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__k_{k}")
    cond = [F.col(k) == F.col(f"__k_{k}") for k in keys]
    cond.append(F.col(row_pos) > F.col("__start"))
    cond.append(F.col("__end").isNull() | (F.col(row_pos) < F.col("__end")))
    joined = rows.join(renamed, on=cond, how=how)
    return joined.select(*rows.columns, "__start", *payload)
