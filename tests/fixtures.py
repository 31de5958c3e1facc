"""Small made-up exports for unit tests.

All station numbers, names and records here are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from railyard.sources.tables import ExportTables, from_frames


def rec(n_fields: int, values: dict[int, object]) -> str:
    """A ``rec;`` line with ``n_fields`` fields; ``values`` by 1-based position.

    Strings are written quoted, numbers bare, missing positions empty.
    """
    out = []
    for pos in range(1, n_fields + 1):
        v = values.get(pos)
        if v is None:
            out.append("")
        elif isinstance(v, str):
            out.append(f'"{v}"')
        else:
            out.append(str(v))
    return "rec;" + ";".join(out)


def catalog_row(auto_key: int, uvz: str, lierg: str, kbez: str, textpfp: str, aktiv: str = "Y", long_name: str = "") -> str:
    return rec(23, {1: auto_key, 2: uvz, 3: lierg, 4: kbez, 6: textpfp, 8: aktiv, 22: long_name})


def fa(direction: str, day: str, key: str, start: str, pattern: str, vehicle: str = "", restriction: str = "") -> str:
    """A trip record in the planning layout (made up)."""
    veh = vehicle.ljust(2) if vehicle else "  "
    rest = f"{restriction} " if restriction else ""
    return f"FA{direction}{day}{key}000000000{start}1{pattern} {veh}{rest}    01220422922955128000"


# Line file of line '10000 ' (key 10000_): stop list with a repeated stop
# (a dwell), a platform on the last stop, one timing pattern, two trips,
# headsign rules and a route description.
LINE_FILE = [
    (1, "FW004H01000002010000040100000401000006"),
    (2, "STH001003B    "),
    (3, "FTH00001  00050207N"),
    (4, fa("H", "0", "0001", "0800", "00001")),
    (5, fa("H", "0", "0002", "2350", "00001", vehicle="T")),
    (6, fa("H", "0", "0003", "0900", "00009")),
    (7, 'EEH "Zentrum" 0000000000-00000001_000'),
    (8, 'EEH "Ring" 0000100000-00000003_000'),
    (9, 'BUH "" "bus" "" "Nord - " "Süd" "" "" 0N'),
]


def tiny_export(spark: SparkSession, line_file: list[tuple[int, str]] | None = None) -> ExportTables:
    export = [
        ("lin/lnrlit", 1, "tbl;TabelleLnrlit"),
        ("lin/lnrlit", 2, catalog_row(1, "lin", "10000 ", "j26", "1 ")),
        ("bzw", 1, "tbl;OpBranch"),
        ("bzw", 2, rec(13, {1: 1, 2: "10", 3: "Verkehrsbetrieb Test"})),
    ]
    lines = [("lin/10000_.j26", n, t) for n, t in (line_file or LINE_FILE)]
    return from_frames(
        spark.createDataFrame(export, "file string, line_no bigint, text string"),
        spark.createDataFrame(lines, "file string, line_no bigint, text string"),
        spark.createDataFrame([], "shape_id string, xml string"),
        spark.createDataFrame([("bus", 3), ("T", 0)], "source_type string, route_type int"),
    )
