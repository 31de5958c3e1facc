"""Every job on the odd tables: unique keys and a plan without slow paths.

The odd tables hold nulls, repeated keys and malformed records.  Each job
must still produce one row per key of its table, and its physical plan
must contain no Python UDF, no cartesian product and no nested-loop join.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard import jobs

KEYS = {
    "source_file_inventory": ["source_table", "file"],
    "staging_load": ["table_name", "input"],
    "load_rejects": ["file", "line_no"],
    "line_catalog": ["lierg"],
    "classify_line_records": ["file", "line_no"],
    "stop_patterns": ["file", "line_no", "pos"],
    "timing_patterns": ["file", "line_no", "pos"],
    "trip_records": ["file", "line_no"],
    "headsign_rules": ["file", "line_no"],
    "route_descriptions": ["file", "line_no"],
    "build_agency": ["agency_id"],
    "stop_names": ["hstnr"],
    "stop_zones": ["hstnr"],
    "stop_coordinates": ["stop_id"],
    "build_stops": ["stop_id"],
    "flagged_stops": ["stop_id"],
    "used_stops": ["stop_id"],
    "service_periods": ["service_id"],
    "feed_range": [],
    "service_days": ["service_id", "date"],
    "build_calendar": ["service_id"],
    "holiday_dates": ["date"],
    "build_calendar_dates": ["service_id", "date"],
    "holiday_exceptions": ["service_id", "date"],
    "used_services": ["service_id"],
    "used_service_dates": ["service_id", "date"],
    "representative_dates": ["trip_id"],
    "trip_service_dates": ["trip_id", "service_date"],
    "build_routes": ["route_id"],
    "build_trips": ["trip_id"],
    "stop_events": ["trip_id", "stop_sequence"],
    "build_stop_times": ["trip_id", "stop_sequence"],
    "trip_sequences": ["trip_id"],
    "trip_endpoints": ["trip_id"],
    "timetable_rejects": ["file", "line_no", "reason"],
    "orphan_trips": ["trip_id"],
    "stop_time_order_check": ["trip_id"],
    "transfer_rules": ["file", "line_no", "from_day", "to_day"],
    "transfer_arrivals": ["file", "line_no", "from_day", "to_day", "trip_id", "stop_id", "arrival_min"],
    "transfer_connections": ["file", "line_no", "from_trip_id", "from_stop_id", "to_trip_id"],
    "build_transfers": ["from_stop_id", "to_stop_id", "from_trip_id", "to_trip_id"],
    "assign_blocks": ["trip_id"],
    "block_sizes": ["block_id"],
    "transfer_rule_coverage": ["file", "line_no"],
    "shape_assignment": ["trip_id"],
    "shape_requests": ["shape_id"],
    "shape_points": ["shape_id", "shape_pt_sequence"],
    "shape_headsigns": ["shape_id"],
    "apply_shapes": ["trip_id"],
    "daily_departures_per_stop": ["stop_id", "service_date"],
    "daily_trips_per_route": ["route_id", "service_date"],
    "route_summary": ["route_id"],
    "departures_per_stop_hour": ["stop_id", "service_id", "hour"],
    "station_route_counts": ["station"],
    "trip_duration_by_route": ["route_id", "direction_id"],
    "approx_daily_active_stops": ["agency_id", "service_date"],
    "approx_headway_quantiles": ["stop_id", "service_id"],
    "feed_integrity_report": ["check"],
    "convert_feed": ["table_name"],
    "raw_export_lines": ["file", "line_no"],
    "convert_delivery": ["trip_id"],
    "timetable_changes": ["trip_id"],
    "shape_request_table": ["shape_id"],
    "peak_vehicles": ["agency_id", "date"],
    "earliest_arrivals": ["station"],
    "feed_rejects": [],
}

SLOW_PATH_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique_and_plan_clean(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in SLOW_PATH_NODES:
        assert node not in plan, f"{name} plans {node}"
    keys = KEYS[name]
    if keys:
        dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
        assert dup == [], f"{name} repeats key {dup}"
    elif name == "feed_range":
        assert df.count() == 1
    else:
        df.limit(1).collect()
