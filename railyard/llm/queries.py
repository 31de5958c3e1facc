"""The corpus jobs over a folder of tables, one function each.

Every function takes the session and the folder and returns a DataFrame over
the whole table.  The operators beside this module return texts, spans and
files; the functions here reduce them to compact columns and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import (
    alignment,
    decontamination,
    licenses,
    line_dedup,
    near_documents,
    near_vectors,
    packing,
    secrets,
    tokens,
    top_scores,
    toxicity,
    url_filter,
    whitening,
)
from railyard.llm.expressions import version, whole_numbers
from railyard.session import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, all spans and a checksum of the basic ones."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    basic = F.filter("spans", lambda s: s["order"] < len(secrets.BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES],
        F.sha2(F.array_join(F.transform(basic, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"),
    )


def decontaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and whether it counts as contaminated."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document after boilerplate lines are gone: line counts and a checksum of the text."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", kept)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices that documents contain, with the share of the notice found."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by url rules and else by the host's place in the link graph."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Direct links and component of every embedding; one vector of each component is kept."""
    linked = near_vectors.near_vectors(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    scratch = Scratch(spark, "packing")
    pieces = packing.cut_documents(_table(spark, folder, "documents"), tokens.default_tokenizer("byte_bpe_50k.json"), scratch)
    return packing.place(tokens.checksummed(pieces), pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's ids, from the written token table."""
    path = Scratch(spark, "token-table").path("tokens")
    tokens.write_token_table(_table(spark, folder, "documents"), path, tokens.default_tokenizer("word_bpe_49k.json"))
    found = tokens.checksummed(tokens.read_token_table(spark, path).select("doc_id", "start", "ids"))
    return found.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of direct links of every document; one document of each class is kept."""
    documents = _table(spark, folder, "documents")
    found = near_documents.near_duplicates(documents)
    class_id = F.coalesce("class_id", "doc_id")
    return documents.select("doc_id", version(F.col("text")).alias("version")).join(found, ["doc_id", "version"], "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (class_id == F.col("doc_id")).alias("kept")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure the scores."""
    held_out = lambda doc_id: F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out("doc_id"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "neighbours", "nearest"
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of every embedding, scaled to equal variance."""
    found = whitening.whiten(whole_numbers(_table(spark, folder, "embeddings"), 1024, 100_000))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links between them are."""
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return alignment.align_documents(_table(spark, folder, "documents"), *map(tokens.default_tokenizer, names))


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return top_scores.top_scores(whole_numbers(_table(spark, folder, "embeddings"), 64), F.col("vec_id") % 20 == 0)
