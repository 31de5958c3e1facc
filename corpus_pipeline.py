"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder with the other tables.  Its result is written as Parquet and read again,
so a lost executor never costs more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.decontamination import drop_contaminated
from railyard.llm.line_dedup import drop_repeated_lines
from railyard.llm.near_documents import drop_near_duplicates
from railyard.llm.packing import pack_documents
from railyard.llm.tokens import default_tokenizer
from railyard.llm.toxicity import drop_toxic
from railyard.session import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble labelled toxic ones go."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that many documents repeat stay in one of them; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs)
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a notable share of benchmark passages go."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their place in sequences of equal size."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in the folder."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, folder), f"stage-{number}")
        if number > 0:
            scratch.drop(f"stage-{number - 1}")
    return docs
