"""Entry points: one function per job, each taking ``(spark, root)``.

``root`` is an export folder holding the raw tables ``export_lines``,
``line_file_lines``, ``planner_responses`` and ``route_type_lookup``; a
delivery holds ``raw_export_files`` instead.

Jobs that build a table of the feed write it as Parquet and return it as read
from the written files.  They take the folder to write to, which defaults to one
for this state of the export below the session's shared folder.  Each run adds a
version (see ``PublishedTables``), so earlier results stay readable.
``assign_blocks`` and ``apply_shapes`` update the present trips table in their
own columns.  ``export_feed`` and ``convert_feed`` replace an earlier feed and
return a report of what they wrote.  All other jobs return a lazy DataFrame; those
that read the line files' headers or the calls of trips first write those to the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from railyard.operators.published import PublishedTables, with_new_values
from railyard.plans import delivery as D
from railyard.plans import operations as O
from railyard.plans import shapes as SH
from railyard.plans.feed import DEFAULT_AS_OF, DEFAULT_SINCE, Conversion
from railyard.plans.transfers import ARRIVAL_COLUMNS
from railyard.session import Scratch, checkpoint_dir
from railyard.sources import export_files as X
from railyard.sources import line_files as L
from railyard.sources.raw_files import delivered_lines, read_export_folder
from railyard.sources.tables import fingerprint, has_table, load_export, read_table

PLANNER_ENDPOINT = "http://planner.example/XML_TRIP_REQUEST2"
# Details of the operator that a delivery is converted for.
AGENCY_DETAILS = {"agency_url": "http://www.meinVerkehrsbetrieb.de", "agency_phone": "00491234567"}


def conversion(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    since: dt.date = DEFAULT_SINCE,
    reuse: bool = False,
) -> Conversion:
    """The conversion of one export folder.

    ``reuse`` writes the per-trip table once; jobs whose plan reads it
    more than once pass it.
    """
    return Conversion(load_export(spark, root), as_of=as_of, since=since, reuse=reuse)


def shared(spark: SparkSession, root: str) -> Conversion:
    return conversion(spark, root, reuse=True)


def _shared(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def _tables(spark: SparkSession, root: str, path: str | None) -> PublishedTables:
    """The tables written for an export."""
    return PublishedTables(spark, path or _shared(spark, f"tables-{fingerprint(spark, root)}"))


# ------------------------------------------------------------------ sources
def source_file_inventory(spark, root):
    return X.source_file_inventory(load_export(spark, root))


def staging_load(spark, root, path: str | None = None):
    tables = load_export(spark, root)
    X.write_staging(tables, path or _shared(spark, "staging"))
    return X.staging_load(tables)


def load_rejects(spark, root):
    return X.load_rejects(load_export(spark, root))


def line_catalog(spark, root):
    return conversion(spark, root).catalog.select(*L.LINE_CATALOG_COLUMNS)


def classify_line_records(spark, root):
    c = conversion(spark, root)
    return L.classify_line_records(c.tables, c.catalog)


def stop_patterns(spark, root):
    return L.stop_patterns(load_export(spark, root).line_file_lines)


def timing_patterns(spark, root):
    return L.timing_patterns(load_export(spark, root).line_file_lines)


def trip_records(spark, root):
    return L.trip_records(load_export(spark, root).line_file_lines).select(*L.TRIP_RECORD_COLUMNS)


def headsign_rules(spark, root):
    return L.headsign_rules(load_export(spark, root).line_file_lines).select(*L.HEADSIGN_RULE_COLUMNS)


def route_descriptions(spark, root):
    return L.route_descriptions(load_export(spark, root).line_file_lines).select(*L.ROUTE_DESCRIPTION_COLUMNS)


# ------------------------------------------------------------ agency, stops
def build_agency(spark, root):
    return conversion(spark, root).agency


def stop_names(spark, root):
    return conversion(spark, root).stop_names()


def stop_zones(spark, root):
    return conversion(spark, root).stop_zones()


def stop_coordinates(spark, root):
    return conversion(spark, root).stop_coordinates()


def build_stops(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(conversion(spark, root).stops, "stops")


def flagged_stops(spark, root):
    return conversion(spark, root).flagged_stops()


def used_stops(spark, root):
    return conversion(spark, root).used_stops


# ---------------------------------------------------------------- calendars
def service_periods(spark, root):
    return conversion(spark, root).service_periods


def feed_range(spark, root):
    return conversion(spark, root).feed_range


def service_days(spark, root):
    return conversion(spark, root).service_days


def build_calendar(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(conversion(spark, root).calendar, "calendar")


def holiday_dates(spark, root):
    return conversion(spark, root).holiday_dates


def holiday_exceptions(spark, root):
    return conversion(spark, root).holiday_exceptions


def build_calendar_dates(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(conversion(spark, root).calendar_dates, "calendar_dates")


def used_services(spark, root):
    return conversion(spark, root).used_services


def used_service_dates(spark, root):
    return conversion(spark, root).used_service_dates


def representative_dates(spark, root):
    return conversion(spark, root).representative_dates


def trip_service_dates(spark, root):
    return conversion(spark, root).trip_service_dates()


# ---------------------------------------------------------------- timetable
def build_routes(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(conversion(spark, root).routes, "routes")


def build_trips(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(conversion(spark, root).trips, "trips")


def stop_events(spark, root):
    return conversion(spark, root).stop_events


def build_stop_times(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(conversion(spark, root).stop_times, "stop_times")


def trip_sequences(spark, root):
    return conversion(spark, root).trip_sequences


def trip_endpoints(spark, root):
    return conversion(spark, root).trip_endpoints


def timetable_rejects(spark, root):
    return conversion(spark, root).timetable_rejects()


def orphan_trips(spark, root):
    return conversion(spark, root).orphan_trips()


def stop_time_order_check(spark, root):
    return conversion(spark, root).stop_time_order_check()


# ---------------------------------------------------------------- transfers
def transfer_rules(spark, root):
    return conversion(spark, root).transfer_rules


def transfer_arrivals(spark, root):
    return conversion(spark, root).transfer_arrivals_full.select(*ARRIVAL_COLUMNS)


def transfer_connections(spark, root):
    return shared(spark, root).transfer_connections


def build_transfers(spark, root, path: str | None = None):
    return _tables(spark, root, path).write(shared(spark, root).transfers, "transfers")


def assign_blocks(spark, root, path: str | None = None):
    """Block of every linked trip; the trips table is updated with the block ids."""
    conv, tables = shared(spark, root), _tables(spark, root, path)
    blocks = tables.write(conv.blocks.select("trip_id", "block_id"), "blocks")
    trips = tables.read("trips") or conv.trips
    tables.write(with_new_values(trips, blocks, "trip_id", ["block_id"]), "trips")
    return blocks


def block_sizes(spark, root):
    return shared(spark, root).block_sizes()


def transfer_rule_coverage(spark, root):
    return shared(spark, root).transfer_rule_coverage()


# ------------------------------------------------------------------- shapes
def shape_assignment(spark, root):
    return shared(spark, root).shape_assignment


def shape_requests(spark, root):
    return shared(spark, root).shape_requests()


def shape_request_table(spark, root, path: str | None = None, endpoint: str = PLANNER_ENDPOINT, stop_prefix: str = ""):
    requests = shared(spark, root).shape_requests()
    return _tables(spark, root, path).write(SH.request_table(requests, endpoint, stop_prefix), "shape_requests")


def shape_points(spark, root, path: str | None = None):
    """The shapes table; documents that cannot be read are written to ``malformed_responses``."""
    conv = conversion(spark, root)
    _tables(spark, root, path).write(SH.malformed_responses(conv.tables.planner_responses), "malformed_responses")
    return _tables(spark, root, path).write(conv.shapes, "shapes")


def shape_headsigns(spark, root):
    return conversion(spark, root).shape_headsigns


def apply_shapes(spark, root, path: str | None = None):
    """Updates the trips table with shape ids and planner headsigns.

    Returns the trips without block ids, whether or not the table has them.
    """
    conv, tables = shared(spark, root), _tables(spark, root, path)
    trips, shaped = tables.read("trips"), conv.apply_shapes()
    updated = tables.write(with_new_values(trips, shaped, "trip_id", ["shape_id", "trip_headsign"]) if trips else shaped, "trips")
    return updated.withColumn("block_id", F.lit(None).cast("string"))


# ---------------------------------------------------------------- analytics
def daily_departures_per_stop(spark, root):
    return conversion(spark, root).daily_departures_per_stop()


def daily_trips_per_route(spark, root):
    return conversion(spark, root).daily_trips_per_route()


def route_summary(spark, root):
    return shared(spark, root).route_summary()


def departures_per_stop_hour(spark, root):
    return conversion(spark, root).departures_per_stop_hour()


def station_route_counts(spark, root):
    return conversion(spark, root).station_route_counts()


def trip_duration_by_route(spark, root):
    return conversion(spark, root).trip_duration_by_route()


def approx_daily_active_stops(spark, root):
    return conversion(spark, root).approx_daily_active_stops()


def approx_headway_quantiles(spark, root):
    return conversion(spark, root).approx_headway_quantiles()


# ------------------------------------------------------------- whole feed
def convert_feed(spark, root, path: str | None = None):
    """Whole conversion: writes the pruned seven-table feed with its transfers and shapes, and reports the rows."""
    return shared(spark, root).export_feed(path or _shared(spark, "feed"), extras=True)


def export_feed(spark, root, path: str | None = None):
    """Write the seven CSV tables and report rows written per table."""
    target = path or _shared(spark, "feed_export")
    return shared(spark, root).export_feed(target)


def feed_integrity_report(spark, root):
    return shared(spark, root).feed_integrity_report()


def feed_rejects(spark, root):
    return shared(spark, root).feed_rejects()


# --------------------------------------------------------------- deliveries
def _delivered(spark, root):
    """The lines of a delivery: a table of byte files, or else a folder of the files themselves."""
    if has_table(spark, root, "raw_export_files"):
        return delivered_lines(read_table(spark, root, "raw_export_files"))
    return read_export_folder(spark, root)


def raw_export_lines(spark, root, path: str | None = None):
    """The lines of every delivered file, written as the tables ``export_lines`` and ``line_file_lines``."""
    tables, scratch = _tables(spark, root, path), Scratch(spark, "delivered")
    lines = scratch.write(_delivered(spark, root), "lines")
    names = "export_lines", "line_file_lines"
    written = [tables.write(lines.filter(F.col("source_table") == name).drop("source_table"), name) for name in names]
    scratch.drop("lines")
    first, second = (t.select(F.lit(name).alias("source_table"), "*") for name, t in zip(names, written, strict=True))
    return first.unionByName(second)


def convert_delivery(spark, root, path: str | None = None, agency_details: dict[str, str] = AGENCY_DETAILS):
    """Whole conversion of a delivery into a written feed; one row per written trip."""
    return D.convert_delivery(_delivered(spark, root), path or _shared(spark, "delivery"), agency_details)


def timetable_changes(spark, root):
    """Trips added, removed, rerouted or retimed since the delivery."""
    before = Conversion(D.delivered_tables(_delivered(spark, root)))
    return O.timetable_changes(before.timed_trips, conversion(spark, root).timed_trips)


# --------------------------------------------------------------- operations
def peak_vehicles(spark, root):
    conv = conversion(spark, root)
    return O.peak_vehicles(conv.timed_trips, conv.catalog, conv.running_dates)


def earliest_arrivals(spark, root, start: str = "1000001", date: dt.date = dt.date(2026, 6, 2), minute: int = 8 * 60):
    """Earliest arrival at every station for a traveller who is at ``start`` at this minute of the date."""
    conv = conversion(spark, root)
    return O.earliest_arrivals(conv.stop_time_rows, conv.running_dates, start, date, minute)
