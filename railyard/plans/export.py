"""Writing the feed and checking its references.

``write_feed`` first writes every table to the shared folder for intermediate
tables, so a failing source stops the export before any folder is replaced.
From there it writes one CSV folder per table with a header, replacing earlier
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from railyard.session import Scratch

FEED_TABLES = ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates")
# Tables the conversion builds but leaves out of the default export.
EXTRA_TABLES = ("transfers", "shapes")
TRIP_EXPORT_COLUMNS = ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "block_id"]

# CSV dialect of the feed: header line, '"' quotes and escapes, NULL written
# as an empty field and '' as a quoted empty field, values never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def for_csv(df: DataFrame) -> DataFrame:
    """Dates as YYYYMMDD text; other columns unchanged."""
    cols = [
        F.date_format(F.col(f.name), "yyyyMMdd").alias(f.name) if isinstance(f.dataType, DateType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_feed(spark: SparkSession, feed: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the feed tables under ``path``; return (table_name, rows_written)."""
    names = [n for n in (*FEED_TABLES, *EXTRA_TABLES) if n in feed]
    scratch = Scratch(spark, "feed")
    staged = {name: scratch.write(for_csv(feed[name]), name) for name in names}
    counts = [(name, staged[name].count()) for name in names]
    for name in names:
        staged[name].write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path.rstrip('/')}/{name}")
        scratch.drop(name)
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_feed_table(spark: SparkSession, path: str, name: str, columns: list[str]) -> DataFrame:
    """A written feed table as text columns; empty fields are NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(header="true", quote='"', escape='"', enforceSchema="false").csv(f"{path.rstrip('/')}/{name}")


def integrity_report(feed: dict[str, DataFrame]) -> DataFrame:
    """Violations per reference check between the exported tables."""
    trips, routes, stops = feed["trips"], feed["routes"], feed["stops"]
    st, agency = feed["stop_times"], feed["agency"]
    services = feed["calendar"].select("service_id").unionByName(feed["calendar_dates"].select("service_id")).distinct()

    def missing(df, col, ref, ref_col):
        return df.join(ref.select(F.col(ref_col).alias(col)).distinct(), col, "left_anti")

    checks = [
        ("trip_route", missing(trips, "route_id", routes, "route_id")),
        ("trip_service", missing(trips, "service_id", services, "service_id")),
        ("stop_time_trip", missing(st, "trip_id", trips, "trip_id")),
        ("stop_time_stop", missing(st, "stop_id", stops, "stop_id")),
        (
            "parent_missing",
            missing(stops.filter(F.col("parent_station").isNotNull()).withColumnRenamed("stop_id", "own_id"), "parent_station", stops, "stop_id"),
        ),
        ("route_agency", missing(routes, "agency_id", agency, "agency_id")),
        ("trip_no_times", missing(trips, "trip_id", st, "trip_id")),
    ]
    out = None
    for name, df in checks:
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(F.lit(name).alias("check"), "violations")
        out = c if out is None else out.unionByName(c)
    return out
