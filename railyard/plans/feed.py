"""The conversion as one lazily built DAG.

:class:`Conversion` wires the jobs together.  Each property builds its
DataFrame once per object, so several outputs requested from one conversion
share their inputs (and ``persist`` can be applied to the shared ones).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.plans import analytics as A
from railyard.plans import calendars as C
from railyard.plans import export as E
from railyard.plans import routes as R
from railyard.plans import shapes as SH
from railyard.plans import stops as S
from railyard.plans import timetable as T
from railyard.plans import transfers as TR
from railyard.sources import export_files as X
from railyard.sources import line_files as L
from railyard.session import Scratch
from railyard.sources.tables import ExportTables

DEFAULT_AS_OF = dt.date(2026, 6, 1)
DEFAULT_SINCE = dt.date(2012, 1, 1)
# What a stop time takes over from its trip.
EVENT_COLUMNS = ["route_id", "line_key", "direction", "day_type", "service_id"]


class Conversion:
    """All jobs of one export, sharing intermediate results.

    With ``reuse=True`` the per-trip table (one row per winning trip) is written
    once to the session's shared folder, as Parquet.  Jobs that read it several
    times (the whole feed, transfers, shapes, integrity checks) then scan the
    columns they need of a compact copy instead of decoding the line files again
    for every consumer, and a lost executor costs a re-read rather than a re-run
    of the decoding.  The copy names the run of each trip; its calls are written
    once for the run and looked up where they are wanted.
    """

    def __init__(
        self,
        tables: ExportTables,
        as_of: dt.date = DEFAULT_AS_OF,
        since: dt.date = DEFAULT_SINCE,
        reuse: bool = False,
        agency_details: dict[str, str] | None = None,
    ):
        self.tables = tables
        self.as_of = as_of
        self.since = since
        self.reuse = reuse
        self.agency_details = agency_details

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written once and read back if the conversion reuses its tables."""
        return self.scratch.write(df, name, compression="zstd") if self.reuse else df

    @cached_property
    def scratch(self) -> Scratch:
        return Scratch(self.spark, "conversion")

    @property
    def spark(self):
        return self.tables.spark

    # ---------------------------------------------------------------- sources
    @cached_property
    def staging(self) -> X.Staging:
        return X.staging(self.tables)

    def staging_table(self, name: str) -> DataFrame:
        return self.staging.table(name)

    @cached_property
    def active_lines(self) -> DataFrame:
        return L.active_lines(self.staging)

    @cached_property
    def catalog(self) -> DataFrame:
        return L.line_catalog(self.tables, self.active_lines)

    @cached_property
    def catalog_lines(self) -> DataFrame:
        return L.catalog_lines(self.tables, self.active_lines)

    # ------------------------------------------------------------- timetable
    @cached_property
    def header_lines(self) -> DataFrame:
        """The header records, written once: they are few, and every decoder would scan all lines for them again."""
        return self.scratch.write(L.header_lines(self.catalog_lines), "headers", compression="zstd")

    @cached_property
    def runs(self) -> DataFrame:
        """The calls of all runs, written once: the trip table is joined to them, and often its result again."""
        return self.scratch.write(T.runs(self.header_lines), "runs", compression="zstd")

    @cached_property
    def decoded_trips(self) -> DataFrame:
        return T.decoded_trips(self.catalog_lines)

    @cached_property
    def line_blocks(self) -> DataFrame:
        """Written once: the trips and every table of headers are dealt to the same blocks."""
        return self.scratch.write(T.line_blocks(self.active_lines, self.tables.line_file_lines), "line_blocks", compression="zstd")

    @cached_property
    def winning_trips(self) -> DataFrame:
        return T.winning_trips(self.decoded_trips, self.line_blocks)

    @cached_property
    def trip_table(self) -> DataFrame:
        trips = T.trip_table(self.winning_trips, self.header_lines, self.line_blocks, self.runs)
        return self._shared(trips.drop(*T.CALL_COLUMNS), "trips") if self.reuse else trips

    @cached_property
    def timed_trips(self) -> DataFrame:
        """The trips with their runs, for whatever needs no headsigns.  A trip table that is written already serves as well."""
        if self.reuse and "trip_table" in vars(self):
            return self.trip_table
        timed = self._timed(self.decoded_trips)
        return self._shared(timed.drop(*T.CALL_COLUMNS), "timed_trips") if self.reuse else timed

    def _timed(self, decoded: DataFrame) -> DataFrame:
        return T.timed_trips(T.winning_trips(decoded.drop("train"), self.line_blocks), self.runs, self.line_blocks)

    @cached_property
    def timed_trips_with_calls(self) -> DataFrame:
        return T.with_calls(self.timed_trips, self.runs) if self.reuse else self.timed_trips

    @cached_property
    def trips_with_calls(self) -> DataFrame:
        """The trips that have stop times, with their calls."""
        return T.with_calls(self.trip_table, self.runs) if self.reuse else self.trip_table

    @cached_property
    def trips(self) -> DataFrame:
        if self.reuse:
            return T.build_trips(self.trip_table)
        return T.build_trips(T.trip_table(self.winning_trips, self.header_lines, self.line_blocks))

    @cached_property
    def trip_keys(self) -> DataFrame:
        """``(trip_id, route_id, service_id)`` of every trip."""
        keys = [*T.SAME_KEY, "restriction", "file", "line_no", "route_id"]
        trips = self.timed_trips if self.reuse else T.winning_trips(self.decoded_trips.select(*keys), self.line_blocks)
        return trips.select("trip_id", "route_id", "service_id")

    @cached_property
    def service_ids(self) -> DataFrame:
        """The services of all trips.  Records of the same trip name the same service."""
        return (self.timed_trips if self.reuse else self.decoded_trips).select("service_id").distinct()

    @cached_property
    def stop_time_rows(self) -> DataFrame:
        """Stop times with minutes, station and trip attributes."""
        return T.stop_time_rows(self.trips_with_calls, EVENT_COLUMNS)

    @cached_property
    def stop_times(self) -> DataFrame:
        return T.format_stop_times(self.stop_time_rows)

    @cached_property
    def stop_events(self) -> DataFrame:
        return T.stop_events(self.timed_trips_with_calls)

    @cached_property
    def trip_records(self) -> DataFrame:
        return L.trip_records(self.catalog_lines)

    @cached_property
    def route_descriptions(self) -> DataFrame:
        return L.route_descriptions(self.header_lines)

    @cached_property
    def resolved_routes(self) -> DataFrame:
        src = R.route_sources(self.catalog, self.route_descriptions, self.trip_records)
        return R.resolve_routes(src, self.tables.route_type_lookup)

    @cached_property
    def routes(self) -> DataFrame:
        return R.build_routes(self.resolved_routes)

    @cached_property
    def agency(self) -> DataFrame:
        return R.build_agency(self.staging_table("OpBranch"), self.agency_details)

    def timetable_rejects(self) -> DataFrame:
        lines = self.catalog_lines
        fw = L.fw_records(self.header_lines).filter(~F.col("valid")).select(
            "file", "line_no", F.lit("fw_count").alias("reason")
        )
        unparsed = L.unparsed_records(lines)
        tt = self.timed_trips
        missing = tt.filter(F.col("ft_line").isNull()).select(
            "file", "line_no", F.lit("pattern_missing").alias("reason")
        )
        short = tt.filter("short").select("file", "line_no", F.lit("pattern_short").alias("reason"))
        unmapped = R.unmapped_type_rejects(self.resolved_routes)
        no_file = self.catalog.filter(~F.col("has_file")).select(
            "file", F.col("catalog_line").alias("line_no"), F.lit("file_missing").alias("reason")
        )
        out = fw.unionByName(unparsed).unionByName(missing).unionByName(short).unionByName(unmapped).unionByName(no_file)
        return out.select("file", F.col("line_no").cast("bigint"), "reason").distinct()

    def orphan_trips(self) -> DataFrame:
        typed = self.routes.filter(F.col("route_type").isNotNull()).select("route_id")
        return self.trip_keys.join(typed, "route_id", "left_anti").select("trip_id", "route_id")

    # ------------------------------------------------------------- calendars
    @cached_property
    def service_periods(self) -> DataFrame:
        return C.service_periods(self.staging_table("ServiceRestriction"))

    @cached_property
    def feed_range(self) -> DataFrame:
        return C.feed_range(self.service_periods)

    @cached_property
    def service_days(self) -> DataFrame:
        return C.service_days(self.service_periods)

    @cached_property
    def calendar(self) -> DataFrame:
        return C.build_calendar(self.spark, self.service_periods, self.service_days)

    @cached_property
    def holiday_dates(self) -> DataFrame:
        return C.holiday_dates(self.spark, self.feed_range)

    @cached_property
    def holiday_exceptions(self) -> DataFrame:
        return C.holiday_exceptions(self.spark, self.holiday_dates)

    @cached_property
    def calendar_dates(self) -> DataFrame:
        mask = C.mask_exceptions(self.service_days, self.calendar)
        return C.build_calendar_dates(mask, self.holiday_exceptions)

    @cached_property
    def used_services(self) -> DataFrame:
        return self.calendar.join(self.service_ids, "service_id", "left_semi")

    @cached_property
    def used_service_dates(self) -> DataFrame:
        return self.calendar_dates.join(self.service_ids, "service_id", "left_semi")

    @cached_property
    def running_dates(self) -> DataFrame:
        return C.service_running_dates(self.calendar, self.calendar_dates)

    @cached_property
    def representative_dates(self) -> DataFrame:
        return SH.representative_dates(self.trip_keys, self.representative_service_dates)

    @cached_property
    def representative_service_dates(self) -> DataFrame:
        return C.representative_service_dates(self.calendar, self.calendar_dates, self.as_of, self.since)

    # ----------------------------------------------------------------- stops
    @cached_property
    def stop_owners(self) -> DataFrame:
        return S.owners(self.staging)

    @cached_property
    def located_stops(self) -> DataFrame:
        return S.located_owners(self.stop_owners)

    @cached_property
    def stops(self) -> DataFrame:
        return S.build_stops(self.located_stops)

    @cached_property
    def used_stops(self) -> DataFrame:
        return S.used_stops(self.stops, self.calls_by_run().select("call.stop_id"))

    def stop_names(self) -> DataFrame:
        return S.stop_names(self.staging, S.stations(self.staging))

    def stop_zones(self) -> DataFrame:
        return S.stop_zones(self.staging, S.stations(self.staging))

    def stop_coordinates(self) -> DataFrame:
        return S.stop_coordinates(self.located_stops)

    def flagged_stops(self) -> DataFrame:
        return S.flagged_stops(self.stop_owners)

    # ------------------------------------------------------------- transfers
    @cached_property
    def transfer_protection(self) -> DataFrame:
        return self.staging_table("TransferProtection")

    @cached_property
    def transfer_rules(self) -> DataFrame:
        return TR.transfer_rules(self.transfer_protection)

    @cached_property
    def transfer_trips(self) -> DataFrame:
        """The trips that transfer rules may name.

        Records of the same trip have the same line, direction and day type, so all
        others go before any shuffle.  A trip table that is written already serves as well.
        """
        if self.reuse and "trip_table" in vars(self):
            return self.trip_table
        timed = self._timed(TR.trips_of_rules(self.decoded_trips, self.transfer_rules))
        return self._shared(timed.drop(*T.CALL_COLUMNS), "transfer_trips") if self.reuse else timed

    def transfer_events(self, side: str) -> DataFrame:
        """Stop times that a rule's side may name.  Trips of lines without rules go before their calls are looked up."""
        trips = TR.events_at_places(self.transfer_trips, self.transfer_rules, side)
        rows = T.stop_time_rows(T.with_calls(trips, self.runs) if self.reuse else trips, EVENT_COLUMNS)
        return TR.events_at_places(rows, self.transfer_rules, side)

    @cached_property
    def transfer_arrivals_full(self) -> DataFrame:
        feeders = self.transfer_events("from")
        return self._shared(TR.transfer_arrivals(self.transfer_rules, feeders), "arrivals")

    @cached_property
    def transfer_connections(self) -> DataFrame:
        onward = self.transfer_events("to")
        return self._shared(TR.transfer_connections(self.transfer_arrivals_full, onward), "connections")

    @cached_property
    def transfers(self) -> DataFrame:
        return TR.build_transfers(self.transfer_connections)

    @cached_property
    def blocks(self) -> DataFrame:
        return TR.assign_blocks(self.transfer_arrivals_full, self.transfer_connections)

    def transfer_rule_coverage(self) -> DataFrame:
        return TR.transfer_rule_coverage(
            self.transfer_protection, self.transfer_rules, self.transfer_arrivals_full, self.transfer_connections
        )

    @cached_property
    def trips_with_blocks(self) -> DataFrame:
        trips = self.trips  # written first, so that the blocks are found from the same table
        b = self.blocks.select("trip_id", F.col("block_id").alias("assigned_block"))
        t = trips.join(b, "trip_id", "left")
        return t.select(
            "route_id",
            "service_id",
            "trip_id",
            "trip_headsign",
            "trip_short_name",
            "direction_id",
            F.coalesce("assigned_block", "block_id").alias("block_id"),
            "shape_id",
        )

    # ---------------------------------------------------------------- shapes
    @cached_property
    def trip_sequences(self) -> DataFrame:
        return T.trip_sequences(self.timed_trips_with_calls)

    @cached_property
    def trip_endpoints(self) -> DataFrame:
        return T.trip_endpoints(self.timed_trips_with_calls)

    @cached_property
    def trips_with_shape_ids(self) -> DataFrame:
        return SH.with_shape_ids(self.trip_table, self.runs)

    @cached_property
    def shape_assignment(self) -> DataFrame:
        return SH.shape_assignment(SH.with_shape_ids(self.timed_trips, self.runs))

    def shape_requests(self) -> DataFrame:
        return SH.shape_requests(SH.with_shape_ids(self.timed_trips, self.runs), self.representative_service_dates, self.runs)

    @cached_property
    def usable_responses(self) -> DataFrame:
        return SH.usable_responses(self.tables.planner_responses)

    @cached_property
    def shapes(self) -> DataFrame:
        return SH.shape_points(self.usable_responses)

    @cached_property
    def shape_headsigns(self) -> DataFrame:
        return SH.shape_headsigns(self.usable_responses)

    def apply_shapes(self) -> DataFrame:
        return SH.apply_shapes(T.build_trips(self.trips_with_shape_ids), self.shape_headsigns)

    # ------------------------------------------------------------- analytics
    def calls_by_run(self, *keys: str) -> DataFrame:
        return T.calls_by_run(self.timed_trips, self.runs, list(keys))

    def trip_service_dates(self) -> DataFrame:
        return A.trip_service_dates(self.trip_keys, self.running_dates)

    def daily_departures_per_stop(self) -> DataFrame:
        return A.daily_departures_per_stop(self.calls_by_run("service_id"), self.running_dates)

    def daily_trips_per_route(self) -> DataFrame:
        return A.daily_trips_per_route(self.trip_keys, self.running_dates)

    def route_summary(self) -> DataFrame:
        return A.route_summary(self.routes, self.trip_keys, self.calls_by_run("route_id", "start_min"))

    def departures_per_stop_hour(self) -> DataFrame:
        return A.departures_per_stop_hour(self.calls_by_run("service_id", "start_min"))

    def station_route_counts(self) -> DataFrame:
        return A.station_route_counts(self.timed_trips, self.runs, self.stops)

    def trip_duration_by_route(self) -> DataFrame:
        return A.trip_duration_by_route(self.timed_trips_with_calls)

    def approx_daily_active_stops(self) -> DataFrame:
        return A.approx_daily_active_stops(self.calls_by_run("route_id", "service_id"), self.routes, self.running_dates)

    def approx_headway_quantiles(self) -> DataFrame:
        return A.approx_headway_quantiles(self.calls_by_run("service_id", "start_min"))

    def block_sizes(self) -> DataFrame:
        return TR.block_sizes(self.blocks, self.transfer_trips)

    def stop_time_order_check(self) -> DataFrame:
        return T.stop_time_order_check(self.timed_trips, self.runs)

    # ---------------------------------------------------------------- export
    def feed(self, with_blocks: bool = True) -> dict[str, DataFrame]:
        """The seven exported tables, pruned.

        ``with_blocks=False`` leaves ``block_id`` as built from the trip
        records, skipping the iterative block assignment; the rows of every
        table are the same either way.
        """
        trips = self.trips_with_blocks if with_blocks else self.trips
        return {
            "agency": self.agency,
            "stops": self.used_stops,
            "routes": self.routes.filter(F.col("route_type").isNotNull()),
            "trips": trips.select(*E.TRIP_EXPORT_COLUMNS),
            "stop_times": self.stop_times,
            "calendar": self.used_services,
            "calendar_dates": self.used_service_dates,
        }

    def export_feed(self, path: str, extras: bool = False) -> DataFrame:
        """Write the feed as CSV; ``extras`` adds the transfers and shapes tables."""
        feed = self.feed()
        if extras:
            feed.update({"transfers": self.transfers, "shapes": self.shapes})
        return E.write_feed(self.spark, feed, path)

    def feed_integrity_report(self) -> DataFrame:
        # No check reads block_id, so the block assignment is not needed.
        return E.integrity_report(self.feed(with_blocks=False))

    def feed_rejects(self) -> DataFrame:
        """All rows dropped or degraded by any stage: stage, reason, file, line_no, detail."""
        load = X.load_rejects(self.tables).select(
            F.lit("load").alias("stage"), "reason", "file", "line_no", F.col("section").alias("detail")
        )
        tt = self.timetable_rejects().select(
            F.lit("timetable").alias("stage"), "reason", "file", "line_no", F.lit(None).cast("string").alias("detail")
        )
        flagged = self.flagged_stops().select(
            F.lit("stops").alias("stage"), "reason", F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"), F.col("stop_id").alias("detail")
        )
        orphans = self.orphan_trips().select(
            F.lit("export").alias("stage"), F.lit("orphan_trip").alias("reason"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"), F.col("trip_id").alias("detail")
        )
        unsupported = self.transfer_rule_coverage().filter(~F.col("supported")).select(
            F.lit("transfers").alias("stage"), F.lit("unsupported_day_type").alias("reason"), "file", "line_no",
            F.lit(None).cast("string").alias("detail")
        )
        malformed = SH.malformed_responses(self.tables.planner_responses).select(
            F.lit("shapes").alias("stage"), F.lit("malformed_response").alias("reason"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"), F.col("shape_id").alias("detail")
        )
        undated = self.trip_keys.join(self.representative_dates, "trip_id", "left_anti").select(
            F.lit("shapes").alias("stage"), F.lit("undated_trip").alias("reason"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"), F.col("trip_id").alias("detail")
        )
        backwards = C.reversed_periods(self.service_periods).select(
            F.lit("calendars").alias("stage"), F.lit("reversed_period").alias("reason"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"), F.col("service_id").alias("detail")
        )
        out = load
        for part in (tt, flagged, orphans, unsupported, malformed, undated, backwards):
            out = out.unionByName(part)
        return out
