"""Rows that the corpus tests share.  All texts, names and numbers are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zu", "É", "ß"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with columns whose names the operators might use themselves."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(d, t, "x", 1, "of", "key") for d, t in pairs]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, version int, of string, words string")


# Odd but legal: nothing, white space, one word, line ends only, characters beyond the basic plane.
ODD_TEXTS = [None, "", " ", "word", "\n\n", "\r\n", "😀 😀\u2028x", "\x00\x01", "a" * 5000]
