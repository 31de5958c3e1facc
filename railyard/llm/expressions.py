"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words of ASCII letters, digits and any character beyond ASCII, once A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a lambda a plain expression is computed again for every element.
    """
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The normalised words of a text in order; none for null."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def positions(start: Column, count: Column) -> Column:
    """``start, start + 1, ...``: ``count`` integers, none if ``count`` is not positive."""
    none = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(start.cast("int"), (start + count - 1).cast("int"))).otherwise(none)


def version(text: Column) -> Column:
    """Tells rows apart that share a document id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def look_up(rows: DataFrame, table: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each ``key``, also where a few keys hold most rows.

    ``weight`` says how many rows ask for an entry.  Entries with at least
    1 / ``limit`` of all weight, so ``limit`` of them at most, are broadcast;
    the keys of the others, which go through a shuffle, are all rare.
    ``table`` is read several times and should be a written one.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    frequent = F.col(weight).cast("decimal(38,0)") * limit >= total
    common = F.broadcast(table.filter(frequent))
    return rows.join(common, key).unionByName(rows.join(common.select(key), key, "left_anti").join(table.filter(~frequent), key))


def whole_numbers(vectors: DataFrame, steps: int, offset: int = 0) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> ``(vec_id, vector)`` with ``floor(steps * c) + offset`` for each component c.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as if they went on with zeros.  A component whose
    number doesn't fit 32 bits raises an error.
    """
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.filter(F.coalesce(whole, F.lit(False)))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    number = lambda c: (F.floor(c.cast("double") * steps) + offset).cast("int")
    padding = F.array_repeat(F.lit(offset), F.lit(longest) - F.size("embedding"))
    return usable.select(F.col("vec_id").cast("long"), F.concat(F.transform("embedding", number), padding).alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of equal size as the rows of a matrix of doubles."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = len(column)
    flat = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate(flat).astype("f8").reshape(rows, -1) if rows else np.zeros((0, 0))
