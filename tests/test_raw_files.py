"""Raw export files in their code pages round-trip to the line tables."""

from __future__ import annotations

import os
import random

import pytest

# Made-up file contents with characters outside ASCII.
TABLE_LINES = ["tbl;OpBranch", 'rec;1;"10";"Straßenbahn Göttingen Süd";;;;;;;;;;']
LINE_LINES = ["FW001H01000002", 'EEH "Münster Hbf Ä" 0000000000-00000001_000']


def is_line_file_name(file: str) -> bool:
    return "/" in file and file != "lin/lnrlit"


def test_route_type_file(spark, scratch_dir):
    from railyard.sources.tables import read_route_types

    path = os.path.join(scratch_dir, "types.txt")
    with open(path, "w") as f:
        f.write("diva_type;gtfs_route_type\nAST;3\nstrab;0\nFaehre;4\n")
    got = sorted(tuple(r) for r in read_route_types(spark, path).collect())
    assert got == [("AST", 3), ("Faehre", 4), ("strab", 0)]
    assert ("bahn", 2) in {tuple(r) for r in read_route_types(spark).collect()}
