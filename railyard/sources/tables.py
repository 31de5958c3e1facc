"""Raw export tables as DataFrames.

An export folder holds four tables (one parquet dataset each):

* ``export_lines`` – (file, line_no, text): lines of the table files
  (stops, restrictions, branches, transfer rules, line catalog);
* ``line_file_lines`` – (file, line_no, text): lines of the per-line
  timetable files;
* ``planner_responses`` – (shape_id, xml): stored journey-planner answers;
* ``route_type_lookup`` – (source_type, route_type): vehicle type mapping.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.session import configure_session

TABLE_NAMES = ("export_lines", "line_file_lines", "planner_responses", "route_type_lookup")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of an export folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def fingerprint(spark: SparkSession, root: str) -> str:
    """Tells apart folders and states of a folder, by the names, sizes and times of its files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class ExportTables:
    """The raw tables of one export, with text normalised.

    ``text`` loses a trailing carriage return: files may come with CRLF or
    LF endings and the record layouts never include the CR.
    """

    export_lines: DataFrame
    line_file_lines: DataFrame
    planner_responses: DataFrame
    route_type_lookup: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.export_lines.sparkSession


def strip_cr(col):
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def from_frames(
    export_lines: DataFrame,
    line_file_lines: DataFrame,
    planner_responses: DataFrame | None = None,
    route_type_lookup: DataFrame | None = None,
) -> ExportTables:
    """Wrap already loaded DataFrames (tests, streaming micro-batches)."""
    spark = export_lines.sparkSession
    if planner_responses is None:
        planner_responses = spark.createDataFrame([], "shape_id string, xml string")
    if route_type_lookup is None:
        route_type_lookup = spark.createDataFrame([], "source_type string, route_type int")
    return ExportTables(
        export_lines=export_lines.select("file", "line_no", strip_cr(F.col("text")).alias("text")),
        line_file_lines=line_file_lines.select(
            "file", "line_no", strip_cr(F.col("text")).alias("text")
        ),
        planner_responses=planner_responses.select("shape_id", "xml"),
        route_type_lookup=route_type_lookup.select(
            "source_type", F.col("route_type").cast("int").alias("route_type")
        ),
    )


# Default mapping of planning vehicle types to GTFS route types: AST, bus,
# Fahrradbus and SAM are buses (3), bahn is rail (2), strab is tram (0).
DEFAULT_ROUTE_TYPES = [("AST", 3), ("bus", 3), ("bahn", 2), ("Fahrradbus", 3), ("SAM", 3), ("strab", 0)]


def read_route_types(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The vehicle-type lookup as (source_type, route_type).

    ``path`` names a ';'-separated text file with a header line (planning
    type; GTFS route type), which users extend with their own types; without
    a path the default mapping is returned.
    """
    if path is None:
        return spark.createDataFrame(DEFAULT_ROUTE_TYPES, "source_type string, route_type int")
    raw = spark.read.option("sep", ";").option("header", "true").csv(path)
    first, second = raw.columns[:2]
    return raw.select(
        F.col(first).alias("source_type"), F.col(second).try_cast("int").alias("route_type")
    ).filter(F.col("source_type").isNotNull() & F.col("route_type").isNotNull())


def load_export(spark: SparkSession, root: str) -> ExportTables:
    """Load the four raw tables of the export folder ``root``."""
    configure_session(spark)
    return from_frames(
        read_table(spark, root, "export_lines"),
        read_table(spark, root, "line_file_lines"),
        read_table(spark, root, "planner_responses"),
        read_table(spark, root, "route_type_lookup"),
    )
