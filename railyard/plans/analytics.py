"""Timetable analytics over the built feed.

Figures on calls take them from ``timetable.calls_by_run``: trips of the same
run are counted first, so no stop time is written out for each trip.  Per-date
figures are computed per service first, so a stop time is never multiplied by
the dates its trip runs on.  Counts then follow the weeks in which services start
and stop running (``on_dates``); sketches are merged for each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.plans.timetable import RUN_KEY, kept_calls

# Precision of the distinct-count sketches (2^14 registers, about 0.8 %
# relative standard error).
HLL_LG_K = 14


def weekly_changes(running: DataFrame) -> DataFrame:
    """``(service_id, date, change)``: 1 where a service starts running on the weekday of the date, -1 where it stops.

    A service runs on a date if its changes on that weekday up to the date add
    up to 1.  One that keeps to a weekly pattern has two changes for each of its weekdays.
    """
    step = lambda days, change: F.struct(F.date_add("service_date", days).alias("date"), F.lit(change).alias("change"))
    steps = running.select("service_id", F.explode(F.array(step(0, 1), step(7, -1))).alias("step"))
    return steps.groupBy("service_id", "step.date").agg(F.sum("step.change").alias("change")).filter("change <> 0")


def on_dates(counts: DataFrame, running: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, service_date, n)``: the sum of ``counts.n`` over the services that run on each date, where there are any.

    Dates are listed after the services have been summed up.
    """
    changes = counts.join(F.broadcast(weekly_changes(running)), "service_id").groupBy(*keys, "date").agg(F.sum(F.col("n") * F.col("change")).alias("change"))
    weekday = Window.partitionBy(*keys, F.dayofweek("date")).orderBy("date")
    levels = changes.filter("change <> 0").withColumn("n", F.sum("change").over(weekday)).withColumn("until", F.lead("date").over(weekday))
    dates = F.sequence("date", F.date_sub("until", 7), F.expr("interval 7 days"))
    return levels.filter("n > 0").select(*keys, F.explode(dates).alias("service_date"), "n")


def trip_service_dates(trips: DataFrame, running: DataFrame) -> DataFrame:
    return trips.select("trip_id", "service_id").join(running, "service_id").select("trip_id", "service_date")


def daily_departures_per_stop(calls: DataFrame, running: DataFrame) -> DataFrame:
    departures = calls.select("call.stop_id", "service_id", "n").repartition("stop_id")
    per_service = departures.groupBy("stop_id", "service_id").agg(F.sum("n").alias("n"))
    return on_dates(per_service, running, ["stop_id"]).select("stop_id", "service_date", F.col("n").alias("departures"))


def daily_trips_per_route(trips: DataFrame, running: DataFrame) -> DataFrame:
    per_service = trips.groupBy("route_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
    return on_dates(per_service, running, ["route_id"]).select("route_id", "service_date", F.col("n").alias("trips"))


def route_summary(routes: DataFrame, trips: DataFrame, calls: DataFrame) -> DataFrame:
    n_trips = trips.groupBy("route_id").agg(F.count(F.lit(1)).alias("n_trips"))
    departure = F.col("start_min") + F.col("call.departure_min")
    per_stop = calls.groupBy("route_id", "call.stop_id").agg(F.min(departure).alias("first"), F.max(departure).alias("last"))
    stops = per_stop.groupBy("route_id").agg(
        F.count("stop_id").alias("n_stops"),
        F.min("first").alias("first_departure_min"),
        F.max("last").alias("last_departure_min"),
    )
    out = routes.select("route_id", "route_type").join(n_trips, "route_id", "left").join(stops, "route_id", "left")
    return out.select(
        "route_id",
        "route_type",
        F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
        F.coalesce("n_stops", F.lit(0)).cast("bigint").alias("n_stops"),
        F.col("first_departure_min").cast("int"),
        F.col("last_departure_min").cast("int"),
    )


def departures_per_stop_hour(calls: DataFrame) -> DataFrame:
    hour = F.floor((F.col("start_min") + F.col("call.departure_min")) / 60).cast("int")
    return calls.groupBy("call.stop_id", "service_id", hour.alias("hour")).agg(F.sum("n").alias("departures"))


def station_route_counts(trips: DataFrame, all_runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Routes and trips per station; a trip counts once however often it calls there, so runs are joined after that."""
    parent = stops.select("stop_id", F.coalesce("parent_station", "stop_id").alias("st"))
    j = all_runs.select(*RUN_KEY, F.explode(kept_calls()["stop_id"]).alias("stop_id")).join(parent, "stop_id", "left")
    station = F.coalesce(F.col("st"), F.regexp_extract("stop_id", "^([0-9]*)", 1))
    called_at = j.select(*RUN_KEY, station.alias("station")).distinct()
    sizes = trips.filter("ft_line is not null").groupBy(*RUN_KEY, "route_id").agg(F.count(F.lit(1)).alias("n"))
    per_route = sizes.join(called_at, RUN_KEY).groupBy("station", "route_id").agg(F.sum("n").alias("n"))
    return per_route.groupBy("station").agg(F.count("route_id").alias("n_routes"), F.sum("n").alias("n_trips"))


def trip_duration_by_route(trips: DataFrame) -> DataFrame:
    per_trip = trips.select(
        "route_id",
        F.when(F.col("direction") == "H", 0).otherwise(1).alias("direction_id"),
        F.when(F.col("n_calls") == 1, 0)
        .when(F.col("n_calls") > 1, F.col("last_call.time_min") - F.col("first_call.departure_min"))
        .alias("duration"),
    ).filter(F.col("duration").isNotNull())
    return per_trip.groupBy("route_id", "direction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.min("duration").cast("int").alias("min_min"),
        F.max("duration").cast("int").alias("max_min"),
        F.avg("duration").cast("double").alias("mean_min"),
    )


def approx_daily_active_stops(calls: DataFrame, routes: DataFrame, running: DataFrame) -> DataFrame:
    """Distinct stops per agency and date from mergeable HLL sketches.

    One sketch per (agency, service) is built from the stop times; the
    sketches of the services running on a date are merged.
    """
    agency = routes.select("route_id", "agency_id")
    sk = (
        calls.select("route_id", "service_id", "call.stop_id")
        .join(agency, "route_id")
        .groupBy("agency_id", "service_id")
        .agg(F.hll_sketch_agg("stop_id", HLL_LG_K).alias("sk"))
    )
    j = sk.join(running, "service_id")
    merged = j.groupBy("agency_id", "service_date").agg(F.hll_union_agg("sk", True).alias("sk"))
    return merged.select("agency_id", "service_date", F.hll_sketch_estimate("sk").cast("bigint").alias("active_stops"))


def approx_headway_quantiles(calls: DataFrame) -> DataFrame:
    """Median and 90th percentile of departure gaps per stop and service.

    Departures are first counted per distinct minute, so the ordered step
    runs over at most one row per minute of the day however busy a stop is;
    the gaps then form a weighted sample (zero gaps inside a minute, one gap
    between consecutive minutes) for the frequency-weighted percentile.
    Departures are shuffled once, by stop and service.
    """
    departure = F.col("start_min") + F.col("call.departure_min")
    departures = calls.select("call.stop_id", "service_id", departure.alias("departure_min"), "n").repartition("stop_id", "service_id")
    per_min = departures.groupBy("stop_id", "service_id", "departure_min").agg(F.sum("n").alias("c"))
    w = Window.partitionBy("stop_id", "service_id").orderBy("departure_min")
    per_min = per_min.withColumn("prev", F.lag("departure_min").over(w))
    inside = F.struct(F.lit(0).alias("gap"), (F.col("c") - 1).alias("w"))
    step = F.struct((F.col("departure_min") - F.col("prev")).alias("gap"), F.lit(1).cast("bigint").alias("w"))
    listed = per_min.select("stop_id", "service_id", F.explode(F.array(inside, step)).alias("g")).select("stop_id", "service_id", "g.*")
    gaps = listed.filter("w > 0 and gap is not null").groupBy("stop_id", "service_id", "gap").agg(F.sum("w").alias("w"))
    q = gaps.groupBy("stop_id", "service_id").agg(
        F.sum("w").cast("bigint").alias("n_gaps"),
        F.expr("percentile(gap, array(0.5, 0.9), w)").alias("q"),
    )
    return q.filter(F.col("n_gaps") > 0).select(
        "stop_id", "service_id", "n_gaps", F.get(F.col("q"), 0).alias("p50"), F.get(F.col("q"), 1).alias("p90")
    )
