"""Writing the feed as CSV folders."""

from __future__ import annotations

import glob
import os

from railyard import jobs
from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export


def read_csv_rows(folder):
    rows, header = [], None
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as f:
            lines = f.read().splitlines()
        if lines:
            header = lines[0]
            rows.extend(lines[1:])
    return header, rows


def test_export_writes_headers_counts_and_replaces(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "feed")
    report = {r.table_name: r.rows_written for r in jobs.export_feed(spark, small_dir, target).collect()}
    assert set(report) == {"agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates"}
    header, rows = read_csv_rows(os.path.join(target, "trips"))
    assert header == "route_id,service_id,trip_id,trip_headsign,direction_id,block_id"
    assert len(rows) == report["trips"]
    header, rows = read_csv_rows(os.path.join(target, "calendar"))
    assert header.endswith("start_date,end_date")
    assert all(len(r.split(",")[-1]) == 8 and r.split(",")[-1].isdigit() for r in rows)
    for name, n in report.items():
        assert len(read_csv_rows(os.path.join(target, name))[1]) == n
    # A second run replaces the first instead of appending.
    again = {r.table_name: r.rows_written for r in jobs.export_feed(spark, small_dir, target).collect()}
    assert again == report
    assert len(read_csv_rows(os.path.join(target, "stop_times"))[1]) == report["stop_times"]


def test_export_extras(spark, small_dir, scratch_dir):
    conv = Conversion(load_export(spark, small_dir), reuse=True)
    report = {r.table_name: r.rows_written for r in conv.export_feed(os.path.join(scratch_dir, "feed"), extras=True).collect()}
    assert report["shapes"] == conv.shapes.count()
    assert report["transfers"] == conv.transfers.count()
