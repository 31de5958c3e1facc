"""Table files of the export: file families, sections and typed staging tables.

A table file holds several tables.  A line ``tbl;Name`` opens a section and
every following ``rec;...`` line is one row of it, with ';'-separated fields.
The conversion reads ten of the declared tables; each is exposed as a typed
staging DataFrame carrying ``file``, ``line_no`` and ``input`` (the text after
the last dot of the file name), which together give the load order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.text import field, split_fields
from railyard.operators.asof import asof_join
from railyard.sources.tables import ExportTables

# Field counts of the ten tables the conversion reads (declared layout).
DECLARED_FIELDS = {
    "OpBranch": 13,
    "Stop": 64,
    "Stop_bzn": 12,
    "Stop_hst_koord": 11,
    "Stop_tzonen": 3,
    "Stop_hst_steig": 37,
    "StopPlatformKoord": 11,
    "TabelleLnrlit": 23,
    "ServiceRestriction": 16,
    "TransferProtection": 22,
}

# Columns the jobs use: name -> (1-based field position, Spark type).
STAGING_COLUMNS = {
    "OpBranch": {"bzw": (2, "string"), "bzwtext": (3, "string")},
    "Stop": {"auto_key": (1, "bigint"), "hstnr": (3, "bigint"), "hstname": (39, "string")},
    "Stop_bzn": {"fk_key": (1, "bigint"), "arr_idx": (2, "bigint"), "hstohne": (5, "string")},
    "Stop_hst_koord": {
        "fk_key": (1, "bigint"),
        "arr_idx": (2, "bigint"),
        "plan": (3, "string"),
        "x": (5, "double"),
        "y": (6, "double"),
    },
    "Stop_tzonen": {"fk_key": (1, "bigint"), "arr_idx": (2, "bigint"), "tzonen": (3, "string")},
    "Stop_hst_steig": {
        "fk_key": (1, "bigint"),
        "arr_idx": (2, "bigint"),
        "auto_key": (3, "bigint"),
        "steig": (5, "string"),
    },
    "StopPlatformKoord": {
        "fk_key": (1, "bigint"),
        "arr_idx": (2, "bigint"),
        "plan": (3, "string"),
        "x": (5, "double"),
        "y": (6, "double"),
    },
    "TabelleLnrlit": {
        "auto_key": (1, "bigint"),
        "uvz": (2, "string"),
        "lierg": (3, "string"),
        "kbez": (4, "string"),
        "textpfp": (6, "string"),
        "aktiv": (8, "string"),
        "TextBAlang": (22, "string"),
    },
    "ServiceRestriction": {
        "anfjahr": (2, "bigint"),
        "code": (3, "string"),
        "kenn": (8, "string"),
        "vbt_von": (13, "bigint"),
        "vbt_bis": (14, "bigint"),
        "vt": (15, "string"),
    },
    "TransferProtection": {
        "hst_nr_an": (2, "bigint"),
        "linie_erg_an": (4, "string"),
        "richt_an": (5, "string"),
        "wttyp_an": (6, "string"),
        "zeit_von_an": (7, "bigint"),
        "zeit_bis_an": (8, "bigint"),
        "hst_nr_ab": (9, "bigint"),
        "linie_erg_ab": (11, "string"),
        "richt_ab": (12, "string"),
        "wttyp_ab": (13, "string"),
        "zeit_von_ab": (14, "bigint"),
        "zeit_bis_ab": (15, "bigint"),
        "sitz_blb": (17, "string"),
    },
}


def input_name(file: Column) -> Column:
    """The text after the last '.' of a file name, or the whole name."""
    return F.substring_index(file, ".", -1)


def table_file_family(file: Column) -> Column:
    """Family of a table file; 'other' files are not loaded."""
    return (
        F.when(file.startswith("haltestellen") & ~file.contains("format32"), F.lit("stops"))
        .when(file.startswith("vbesch."), F.lit("restrictions"))
        .when(file == "bzw", F.lit("branches"))
        .when(file.startswith("anschlb."), F.lit("transfers"))
        .when(file == "lin/lnrlit", F.lit("catalog"))
        .otherwise(F.lit("other"))
    )


def source_file_inventory(tables: ExportTables) -> DataFrame:
    """Every export file with family, input name, line count and load flag."""
    table_files = (
        tables.export_lines.groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(
            F.lit("export_lines").alias("source_table"),
            "file",
            table_file_family(F.col("file")).alias("family"),
            "n_lines",
        )
    )
    line_files = (
        tables.line_file_lines.groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.lit("line_file_lines").alias("source_table"), "file", F.lit("line").alias("family"), "n_lines")
    )
    both = table_files.unionByName(line_files)
    return both.select(
        "source_table",
        "file",
        "family",
        input_name(F.col("file")).alias("input"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        (F.col("family") != "other").alias("loaded"),
    )


def loaded_table_lines(tables: ExportTables) -> DataFrame:
    """Lines of the table files that the conversion loads."""
    return tables.export_lines.filter(table_file_family(F.col("file")) != "other")


def section_records(tables: ExportTables) -> DataFrame:
    """Every ``rec;`` line of a loaded file with its section and split fields.

    Columns: file, line_no, input, section (NULL before the first header),
    fields (array of strings, NULL for empty), n_fields.
    """
    lines = loaded_table_lines(tables)
    headers = lines.filter(F.col("text").startswith("tbl;")).select(
        "file",
        F.col("line_no").alias("header_line"),
        F.regexp_replace(F.substring(F.col("text"), 5, 1 << 30), "[\\s\\r]+$", "").alias("section"),
    )
    records = lines.filter(F.col("text").startswith("rec;")).select(
        "file", "line_no", F.substring(F.col("text"), 5, 1 << 30).alias("payload")
    )
    with_section = asof_join(records, headers, ["file"], "line_no", "header_line", how="left")
    fields = split_fields(F.col("payload"))
    return with_section.select(
        "file",
        "line_no",
        input_name(F.col("file")).alias("input"),
        "section",
        fields.alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def _declared_count(section: Column) -> Column:
    expr = None
    for name, count in DECLARED_FIELDS.items():
        expr = (F.when(section == name, F.lit(count)) if expr is None else expr.when(section == name, F.lit(count)))
    return expr


def classified_records(tables: ExportTables) -> DataFrame:
    """Section records with their load outcome.

    ``status`` is 'kept', 'no_section', 'unknown_table' or 'field_count'.
    """
    recs = section_records(tables)
    declared = _declared_count(F.col("section"))
    status = (
        F.when(F.col("section").isNull(), F.lit("no_section"))
        .when(declared.isNull(), F.lit("unknown_table"))
        .when(F.col("n_fields") != declared, F.lit("field_count"))
        .otherwise(F.lit("kept"))
    )
    return recs.withColumn("status", status)


@dataclass
class Staging:
    """Typed staging tables of one export (lazy DataFrames)."""

    records: DataFrame

    def table(self, name: str) -> DataFrame:
        cols = STAGING_COLUMNS[name]
        kept = self.records.filter((F.col("section") == name) & (F.col("status") == "kept"))
        typed = [
            (field(F.col("fields"), pos).try_cast(typ) if typ != "string" else field(F.col("fields"), pos)).alias(col)
            for col, (pos, typ) in cols.items()
        ]
        return kept.select("file", "line_no", "input", *typed)


def staging(tables: ExportTables) -> Staging:
    return Staging(classified_records(tables))


def staging_load(tables: ExportTables) -> DataFrame:
    """Rows kept and rejected per staging table and input."""
    recs = classified_records(tables).filter(F.col("section").isin(list(DECLARED_FIELDS)))
    return recs.groupBy(F.col("section").alias("table_name"), "input").agg(
        F.count(F.when(F.col("status") == "kept", 1)).cast("bigint").alias("kept"),
        F.count(F.when(F.col("status") != "kept", 1)).cast("bigint").alias("rejected"),
    )


def load_rejects(tables: ExportTables) -> DataFrame:
    """``rec;`` lines that cannot be loaded, with the reason."""
    recs = classified_records(tables).filter(F.col("status") != "kept")
    return recs.select(
        "file",
        "line_no",
        "section",
        F.col("status").alias("reason"),
        F.col("n_fields").cast("int").alias("n_fields"),
    )


def write_staging(tables: ExportTables, path: str) -> dict[str, str]:
    """Write every staging table as parquet under ``path``; return the folders."""
    st = staging(tables)
    out = {}
    for name in DECLARED_FIELDS:
        target = f"{path.rstrip('/')}/{name}"
        st.table(name).write.mode("overwrite").parquet(target)
        out[name] = target
    rejects_path = f"{path.rstrip('/')}/_rejects"
    load_rejects(tables).write.mode("overwrite").parquet(rejects_path)
    out["_rejects"] = rejects_path
    return out
