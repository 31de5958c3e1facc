"""Agencies and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.keep_last import keep_last

# Defaults of the agency table (overridable).
AGENCY_DEFAULTS = {
    "agency_url": "http://www.example.com/",
    "agency_timezone": "Europe/Berlin",
    "agency_lang": "de",
    "agency_phone": None,
    "agency_fare_url": None,
}

# Route type given to a described route whose type is not in the lookup.
UNMAPPED_ROUTE_TYPE = 99


def build_agency(branches: DataFrame, overrides: dict | None = None) -> DataFrame:
    """One agency per branch code; the branch row last in load order wins."""
    values = dict(AGENCY_DEFAULTS)
    values.update(overrides or {})
    rows = keep_last(branches.filter(F.col("bzw").isNotNull()), ["bzw"], ["file", "line_no"])

    def lit(name):
        v = values[name]
        return (F.lit(v) if v not in (None, "") else F.lit(None)).cast("string").alias(name)

    return rows.select(
        F.col("bzw").alias("agency_id"),
        F.nullif(F.col("bzwtext"), F.lit("")).alias("agency_name"),
        lit("agency_url"),
        lit("agency_timezone"),
        lit("agency_lang"),
        lit("agency_phone"),
        lit("agency_fare_url"),
    )


def route_sources(catalog: DataFrame, descriptions: DataFrame, trip_records: DataFrame) -> DataFrame:
    """Per catalog route: the catalog line that gives its values, the last BU
    of its file and the last vehicle type of a trip record of its file.

    Columns: route_id, agency_id, short_name, long_name, file, has_file,
    bu_line, bu_type, bu_long_name, fa_line, fa_type.
    """
    winner = keep_last(catalog, ["route_id"], ["catalog_file", "catalog_line"])
    last_bu = descriptions.groupBy("file").agg(
        F.max_by(F.struct(F.col("line_no").alias("bu_line"), F.col("source_type").alias("bu_type"), F.col("long_name").alias("bu_long_name")), "line_no").alias("bu")
    )
    last_fa = (
        trip_records.filter(F.col("vehicle_type").isNotNull())
        .groupBy("file")
        .agg(F.max_by(F.struct(F.col("line_no").alias("fa_line"), F.col("vehicle_type").alias("fa_type")), "line_no").alias("fa"))
    )
    out = winner.join(last_bu, "file", "left").join(last_fa, "file", "left")
    return out.select(
        "route_id",
        "agency_id",
        "short_name",
        "long_name",
        "file",
        "has_file",
        "catalog_file",
        "catalog_line",
        "bu.bu_line",
        "bu.bu_type",
        "bu.bu_long_name",
        "fa.fa_line",
        "fa.fa_type",
    )


def resolve_routes(sources: DataFrame, lookup: DataFrame) -> DataFrame:
    """Route rows with chosen type source and mapped type.

    Adds chosen_type, chosen_line (record holding it), mapped (bool) and
    route_type.
    """
    chosen_type = F.when(F.col("bu_line").isNotNull(), F.col("bu_type")).otherwise(F.col("fa_type"))
    chosen_line = F.when(F.col("bu_line").isNotNull(), F.col("bu_line")).otherwise(F.col("fa_line"))
    lk = lookup.select(F.col("source_type").alias("chosen_type"), F.col("route_type").alias("mapped_type"))
    out = sources.withColumn("chosen_type", chosen_type).withColumn("chosen_line", chosen_line)
    out = out.join(lk, "chosen_type", "left")
    route_type = (
        F.when(~F.col("has_file"), F.lit(None))
        .when(F.col("mapped_type").isNotNull(), F.col("mapped_type"))
        .otherwise(F.lit(UNMAPPED_ROUTE_TYPE))
    ).cast("int")
    return out.withColumn("route_type", route_type).withColumn(
        "mapped", F.col("mapped_type").isNotNull()
    )


def build_routes(resolved: DataFrame) -> DataFrame:
    long_name = F.coalesce(F.col("long_name"), F.col("bu_long_name"))
    return resolved.select(
        "route_id",
        "agency_id",
        F.col("short_name").alias("route_short_name"),
        long_name.alias("route_long_name"),
        "route_type",
    )


def unmapped_type_rejects(resolved: DataFrame) -> DataFrame:
    bad = resolved.filter(F.col("has_file") & F.col("chosen_line").isNotNull() & ~F.col("mapped"))
    return bad.select("file", F.col("chosen_line").alias("line_no"), F.lit("unmapped_type").alias("reason"))
