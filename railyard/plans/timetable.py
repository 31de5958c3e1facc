"""Trips and stop times from the line files.

Design: the few header records of a file (stop lists, platform records,
timing patterns, headsign rules) are reduced to small keyed tables; every trip
record is joined to the header versions in force at its position (as-of joins
by file and line number).

Trip records are shuffled once, by line and block.  The trips of a large line are
dealt to several blocks by their keys, so repeated trips meet in one block, and the
headers of its files stand in every block.
Trips that share a stop list and a timing pattern are of one
run: they make the same calls, each from its own start.  The calls are worked
out once for each run, in minutes after the start, and a trip only looks up its
run.  Stop times need no window and no shuffle by trip, and are exploded at the
end; figures that count calls count the trips of each run first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.text import clock
from railyard.operators import asof
from railyard.operators.asof import asof_join, interval_join, intervals
from railyard.operators.keep_last import keep_last
from railyard.sources.line_files import fw_records, ft_records, headsign_rules, st_records, trip_records


def trip_id_of(line_key: Column, direction: Column, day_type: Column, restriction: Column, trip_key: Column) -> Column:
    return F.concat(line_key, direction, day_type, F.coalesce(restriction, F.lit("")), trip_key)


SAME_KEY = ["line_key", "direction", "day_type", "trip_key"]


def service_id_of() -> Column:
    return F.coalesce("restriction", "day_type")


def decoded_trips(cat_lines: DataFrame) -> DataFrame:
    """The trip records of catalog files with their service ids, repeated trips included."""
    fa = trip_records(cat_lines.select("file", "line_no", "text", "line_key", "route_id")).drop("notice")
    return fa.withColumn("service_id", service_id_of())


def line_blocks(active: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file, line_key, n_blocks)``: to how many blocks the trips of each file's line are dealt."""
    sizes = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    files = active.select("file", "line_key").distinct().join(sizes, "file")
    n_blocks = F.ceil(F.sum("n") / asof.LINES_IN_BLOCK).cast("int").alias("n_blocks")
    return files.join(files.groupBy("line_key").agg(n_blocks), "line_key").select("file", "line_key", "n_blocks")


def _by_block(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows``, each with the key of a trip, partitioned by line and block.  Few lines have more than one block."""
    large = blocks.filter("n_blocks > 1").select("line_key", "n_blocks").distinct()
    block = F.pmod(F.xxhash64("direction", "day_type", "trip_key"), F.coalesce("n_blocks", F.lit(1))).cast("int")
    return rows.join(F.broadcast(large), "line_key", "left").withColumn("block", block).drop("n_blocks").repartition("line_key", "block")


def _in_blocks(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """``headers`` of files once for every block of their lines, partitioned by line and block."""
    every = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return headers.join(blocks, "file").withColumn("block", every).drop("n_blocks").repartition("line_key", "block")


def winning_trips(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per trip_id, the later line winning, partitioned by line and ``block``.

    What can be told from other columns is added after the shuffle.
    """
    dealt = _by_block(decoded.drop("service_id", "vehicle_type"), blocks)
    last = keep_last(dealt, ["line_key", "block", "direction", "day_type", "trip_key", "restriction"], ["file", "line_no"])
    trip_id = trip_id_of(F.col("line_key"), F.col("direction"), F.col("day_type"), F.col("restriction"), F.col("trip_key"))
    return last.withColumn("trip_id", trip_id).withColumn("service_id", service_id_of())


def stop_list_versions(cat_lines: DataFrame) -> DataFrame:
    """Every stop list a trip can see: one row per FW and per following ST.

    Columns: file, mark_line (the FW or ST record the version ends with),
    fw_line, valid, stations (array), stops (array with platform codes).
    A trip uses the version of the latest mark above it.
    """
    fw = fw_records(cat_lines).filter(F.col("n") > 0)
    st = st_records(cat_lines)
    fw_marks = fw.select("file", F.col("line_no").alias("fw_line"))
    st_gov = asof_join(
        st.withColumnRenamed("line_no", "st_line"),
        fw_marks,
        ["file"],
        "st_line",
        "fw_line",
        how="inner",
    )
    marks = fw_marks.select("file", F.col("fw_line").alias("mark_line"), "fw_line").unionByName(
        st_gov.select("file", F.col("st_line").alias("mark_line"), "fw_line")
    )
    applied = (
        marks.alias("m")
        .join(
            st_gov.alias("s"),
            (F.col("m.file") == F.col("s.file"))
            & (F.col("m.fw_line") == F.col("s.fw_line"))
            & (F.col("s.st_line") <= F.col("m.mark_line")),
            "left",
        )
        .groupBy(F.col("m.file").alias("file"), F.col("m.mark_line").alias("mark_line"), F.col("m.fw_line").alias("fw_line"))
        .agg(F.collect_list(F.when(F.col("s.st_line").isNotNull(), F.struct(F.col("s.st_line"), F.col("s.entries")))).alias("sts"))
    )
    appends = F.flatten(F.transform(F.array_sort(F.col("sts")), lambda s: s["entries"]))
    versions = applied.join(
        fw.select("file", F.col("line_no").alias("fw_line"), "valid", "n", "stations"), ["file", "fw_line"], "inner"
    )
    stops = F.when(
        F.col("valid"),
        F.transform(
            F.col("stations"),
            lambda s, i: F.concat(
                s,
                F.array_join(F.transform(F.filter(appends, lambda e: e["idx"] == i), lambda e: e["plat"]), ""),
            ),
        ),
    )
    return versions.select("file", "mark_line", "fw_line", "valid", "stations", stops.alias("stops"))


def _best_rule(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Latest rule per key: (line_no, headsign) of the highest line_no."""
    return rules.groupBy(*keys).agg(F.max_by(F.struct("line_no", "headsign"), "line_no").alias("rule"))


def _stop_rule_sets(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Stop-headsign rules per key, without rules that can never win.

    A rule is dominated by a later rule that starts at or before it; dropping
    dominated rules leaves at most one rule per starting stop, so the list per
    key stays small however many rules a file repeats.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("line_no").desc()).rowsBetween(Window.unboundedPreceding, -1)
    kept = rules.withColumn("later_min", F.min("start_stop").over(w)).filter(
        F.col("later_min").isNull() | (F.col("start_stop") < F.col("later_min"))
    )
    return kept.groupBy(*keys).agg(
        F.collect_list(F.struct("line_no", "start_stop", "headsign")).alias("rules")
    )


def _places() -> Column:
    """The stops of a stop list, each with its position and whether the stops beside it are the same."""
    stop = lambda i: F.get("stops", i)
    place = lambda s, i: F.struct(
        i.alias("seq"),
        F.get("stations", i).alias("station_id"),
        s.alias("stop_id"),
        F.coalesce(stop(i + 1) == s, F.lit(False)).alias("again"),
        F.when(i > 1, stop(i - 1) == s).otherwise(False).alias("before"),
    )
    return F.transform("stops", place)


def _times() -> Column:
    """A timing pattern as minutes since the start at each stop, with the minutes to the next one.

    Stops that the pattern skips have no minutes of their own.
    """
    delta = lambda i: F.get("deltas", i)
    minutes = lambda i: F.aggregate(F.slice("deltas", 1, i + 1), F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))
    time = lambda d, i: F.struct(
        F.when(d.isNotNull(), minutes(i)).alias("minutes"), delta(i + 1).alias("next"), F.when(i > 0, delta(i - 1)).isNotNull().alias("served_before")
    )
    return F.transform("deltas", time)


# What names a run: all trips of a run make the same calls, each from its own start.
RUN_KEY = ["file", "version_line", "ft_line"]
NO_STOP_LIST = -1
DIGESTS = ["stops_digest", "times_digest"]


def runs(headers: DataFrame) -> DataFrame:
    """Every stop list with every timing pattern that holds at the same lines, and the calls they make together.

    Columns: file, pattern_id, version_line, ft_line, ``__start`` and ``__end``
    (the lines between which both hold), short (the timing pattern ends before
    the stop list), calls, ``n_calls`` (how many of them are kept), ``first_call`` and ``last_call`` of those, and their digests.  ``calls`` are the served positions:
    seq, station_id, stop_id, time_min (arrival) and departure_min, both in
    minutes after the start of a trip, and keep (false for the second row of a
    merged dwell).  Above the first stop list of a file version_line is
    ``NO_STOP_LIST``.
    """
    patterns = ft_records(headers)
    versions = stop_list_versions(headers).select("file", "mark_line", "valid", "stations", "stops")
    bare = patterns.select("file").distinct().withColumn("mark_line", F.lit(NO_STOP_LIST).cast("bigint"))
    versions = intervals(versions.unionByName(bare, allowMissingColumns=True), ["file"], "mark_line", "version_line", "version_end")
    times = intervals(patterns, ["file", "pattern_id"], "line_no", "ft_line", "ft_end").withColumn("times", _times()).drop("deltas")
    start, end = F.greatest("version_line", "ft_line"), F.least("version_end", "ft_end")
    both = versions.join(times, "file").withColumn("__start", start).withColumn("__end", end).filter("__end is null or __end > __start + 1")
    both = both.withColumn("places", _places())

    def call(at):
        place, time = at["places"], at["times"]
        dwells = place["again"] & time["next"].isNotNull()
        return F.struct(
            place["seq"].cast("int").alias("seq"),
            place["station_id"].alias("station_id"),
            place["stop_id"].alias("stop_id"),
            time["minutes"].alias("time_min"),
            F.when(dwells, time["minutes"] + time["next"]).otherwise(time["minutes"]).alias("departure_min"),
            (dwells | ~(place["before"] & time["served_before"])).alias("keep"),
        )

    # The longer of the two lists is cut off.
    served = F.filter(F.arrays_zip("places", "times"), lambda at: at["places"].isNotNull() & at["times"]["minutes"].isNotNull())
    return _with_digests(both.select(
        *RUN_KEY,
        "pattern_id",
        "__start",
        "__end",
        (F.col("valid") & (F.size("times") < F.size("places"))).alias("short"),
        F.when(F.col("valid"), F.transform(served, call)).alias("calls"),
    ))


def _with_digests(all_runs: DataFrame) -> DataFrame:
    """``stops_digest`` tells apart the stops of calls, ``times_digest`` their times since the first arrival; NULL without calls."""
    with_first = all_runs.withColumn("kept", kept_calls()).withColumn("n_calls", F.when(F.col("calls").isNotNull(), F.size("kept"))).withColumn("begin", F.get("kept", F.lit(0))["time_min"])
    digest = lambda part: F.when(F.col("n_calls") > 0, F.sha2(F.array_join(F.transform("kept", part), ","), 256))
    since_first = lambda minutes: (minutes - F.col("begin")).cast("string")
    stop = lambda c: F.concat_ws(":", c["seq"].cast("string"), F.length(c["stop_id"]).cast("string"), c["stop_id"])
    ends = {"first_call": F.get("kept", F.lit(0)), "last_call": F.try_element_at("kept", F.lit(-1))}
    times = lambda c: F.concat_ws(":", since_first(c["time_min"]), since_first(c["departure_min"]))
    return with_first.withColumn("stops_digest", digest(stop)).withColumn("times_digest", digest(times)).withColumns(ends).drop("kept", "begin")


TRIP_COLUMNS = [
    "trip_id",
    "file",
    "line_no",
    "line_key",
    "route_id",
    "direction",
    "day_type",
    "trip_key",
    "restriction",
    "service_id",
    "pattern_id",
    "start_min",
]
# What tells about the calls of a run; a written trip table goes without.
CALL_COLUMNS = ["calls", "first_call", "last_call", *DIGESTS]
RUN_COLUMNS = [*RUN_KEY[1:], "short", "n_calls", *CALL_COLUMNS]


def _with_runs(winners: DataFrame, all_runs: DataFrame, blocks: DataFrame) -> DataFrame:
    return interval_join(winners, _in_blocks(all_runs, blocks).hint("shuffle_hash"), ["line_key", "block", "file", "pattern_id"], "line_no")


def timed_trips(winners: DataFrame, all_runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The winning trips with the columns of their runs, as in ``trip_table`` but without headsigns and trains.

    Most figures on calls need neither, so no rule is looked up for them.
    """
    return _with_runs(winners, all_runs, blocks).select(*TRIP_COLUMNS, *RUN_COLUMNS)


def trip_table(winners: DataFrame, headers: DataFrame, blocks: DataFrame, all_runs: DataFrame | None = None) -> DataFrame:
    """One row per winning trip with everything needed for its stop times.

    ``headers`` are the header records (FW, ST, FT, EE) of the same files and
    ``blocks`` those that ``winners`` were dealt to.  ``all_runs`` may be left out
    where only the trips themselves are wanted.

    Columns: trip_id, file, line_no, line_key, route_id, direction, day_type,
    trip_key, restriction, service_id, pattern_id, start_min, train,
    trip_headsign, stop_rules (NULL if none holds), and those of its run:
    version_line, ft_line, short, n_calls, calls, the first and last of them and their digests.
    """
    rules = headsign_rules(headers)
    all_rules = rules.filter("all_trips")
    one_rules = rules.filter(~F.col("all_trips"))
    gkeys = ["file", "direction", "day_type"]
    tkeys = ["file", *SAME_KEY]
    trip_all = _best_rule(all_rules.filter(F.col("start_stop") == 1), gkeys).withColumnRenamed("rule", "h_all")
    trip_one = _best_rule(one_rules.filter(F.col("start_stop") == 0), tkeys).withColumnRenamed("rule", "h_one")
    stop_all = _stop_rule_sets(all_rules.filter(F.col("start_stop") != 1), gkeys).withColumnRenamed("rules", "s_all")
    stop_one = _stop_rule_sets(one_rules.filter(F.col("start_stop") != 0), tkeys).withColumnRenamed("rules", "s_one")

    # A block has few headers next to its trips, which therefore need not be sorted for each join.
    own_rules = _by_block(trip_one.join(stop_one, tkeys, "full"), blocks).hint("shuffle_hash")
    group_rules = _in_blocks(trip_all.join(stop_all, gkeys, "full"), blocks).hint("shuffle_hash")
    trips = winners.join(own_rules, [*tkeys, "block"], "left").join(group_rules, [*gkeys, "line_key", "block"], "left")
    run_columns = [] if all_runs is None else RUN_COLUMNS
    if all_runs is not None:
        trips = _with_runs(trips, all_runs, blocks)

    def after(rule):
        return F.when(rule["line_no"] > F.col("line_no"), rule)

    best = F.greatest(after(F.col("h_all")), after(F.col("h_one")))
    s_all, s_one = F.col("s_all"), F.col("s_one")
    both = F.when(s_all.isNull(), s_one).when(s_one.isNull(), s_all).otherwise(F.concat(s_all, s_one))
    stop_rules = F.when(both.isNotNull(), F.filter(both, lambda r: r["line_no"] > F.col("line_no")))
    return trips.select(
        *TRIP_COLUMNS,
        "train",
        best["headsign"].alias("trip_headsign"),
        stop_rules.alias("stop_rules"),
        *run_columns,
    )


def with_calls(trips: DataFrame, all_runs: DataFrame) -> DataFrame:
    """``trips`` with the calls of their runs; trips without calls are left out."""
    served = all_runs.filter("n_calls > 0").select(*RUN_KEY, "calls", "first_call", "last_call")
    return trips.filter("n_calls > 0").join(served, RUN_KEY)


def calls_by_run(trips: DataFrame, all_runs: DataFrame, keys: list[str]) -> DataFrame:
    """The calls of all trips, those of trips with the same run and ``keys`` as one row with their number ``n``."""
    groups = trips.filter("ft_line is not null").groupBy(*RUN_KEY, *keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.join(all_runs.select(*RUN_KEY, "calls"), RUN_KEY).select(*keys, "n", F.explode("calls").alias("call")).filter("call.keep")


def named_shape() -> Column:
    return F.concat("route_id", "pattern_id")


def build_trips(trips: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return trips.select(
        "route_id",
        "service_id",
        "trip_id",
        "trip_headsign",
        F.col("train").alias("trip_short_name"),
        F.when(F.col("direction") == "H", 0).otherwise(1).alias("direction_id"),
        F.lit(None).cast("string").alias("block_id"),
        F.col("shape_id") if "shape_id" in trips.columns else named_shape().alias("shape_id"),
        *(extra or []),
    )


def stop_events(trips: DataFrame) -> DataFrame:
    """Served positions before dwell merging."""
    ev = trips.select("trip_id", "start_min", F.explode("calls").alias("c"))
    return ev.select(
        "trip_id",
        F.col("c.seq").alias("stop_sequence"),
        F.col("c.stop_id").alias("stop_id"),
        (F.col("start_min") + F.col("c.time_min")).alias("time_min"),
    )


def stop_time_rows(trips: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Stop times with working columns (minutes, station, trip attributes); their headsigns if the trips have rules."""
    extra = extra or []
    ruled = ["stop_rules"] if "stop_rules" in trips.columns else []
    ev = trips.select("trip_id", *extra, "start_min", *ruled, F.explode("calls").alias("c")).filter("c.keep")
    holding = F.filter("stop_rules", lambda r: F.col("c.seq") >= r["start_stop"] - 1)
    headsign = F.array_max(F.transform(holding, lambda r: F.struct(r["line_no"], r["headsign"])))["headsign"]
    return ev.select(
        "trip_id",
        *extra,
        F.col("c.seq").alias("stop_sequence"),
        F.col("c.stop_id").alias("stop_id"),
        F.col("c.station_id").alias("station_id"),
        (F.col("start_min") + F.col("c.time_min")).alias("arrival_min"),
        (F.col("start_min") + F.col("c.departure_min")).alias("departure_min"),
        *[F.when(F.col(rules).isNotNull(), headsign).alias("stop_headsign") for rules in ruled],
    )


STOP_TIME_COLUMNS = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "stop_headsign"]


def format_stop_times(rows: DataFrame) -> DataFrame:
    return rows.select(
        "trip_id",
        clock(F.col("arrival_min")).alias("arrival_time"),
        clock(F.col("departure_min")).alias("departure_time"),
        "stop_id",
        "stop_sequence",
        "stop_headsign",
    )


def kept_calls() -> Column:
    return F.filter("calls", lambda c: c["keep"])


def first_call(trips: DataFrame) -> Column:
    """The first kept call, from the run of a trip if the table has it."""
    return F.col("first_call") if "first_call" in trips.columns else F.get(kept_calls(), F.lit(0))


def last_call(trips: DataFrame) -> Column:
    return F.col("last_call") if "last_call" in trips.columns else F.try_element_at(kept_calls(), F.lit(-1))


def start_of(trips: DataFrame) -> Column:
    """The minute that calls count from: the start of the trip, or midnight in a table without starts."""
    return F.col("start_min") if "start_min" in trips.columns else F.lit(0)


def trip_sequences(trips: DataFrame) -> DataFrame:
    """Ordered stops, departures and count per trip that has stop times."""
    calls = trips.select("trip_id", "start_min", kept_calls().alias("k")).filter(F.size("k") > 0)
    return calls.select(
        "trip_id",
        F.col("k.stop_id").alias("stops"),
        F.transform("k.departure_min", lambda minutes: clock(F.col("start_min") + minutes)).alias("departures"),
        F.size("k").alias("n"),
    )


def trip_endpoints(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", "start_min", first_call(trips).alias("first"), last_call(trips).alias("last")).filter("first is not null").select(
        "trip_id",
        F.col("first.stop_id").alias("origin"),
        F.col("last.stop_id").alias("destination"),
        clock(F.col("start_min") + F.col("first.departure_min")).alias("start"),
    )


def trip_stations(trips: DataFrame, extra: list[str]) -> DataFrame:
    """First, middle and last station of each trip with stop times, without platform codes, and its first departure."""
    out = trips.select("trip_id", *extra, "start_min", kept_calls().alias("k")).filter(F.size("k") > 0)
    station = lambda call: call["station_id"]
    return out.select(
        "trip_id",
        *extra,
        station(F.get("k", F.lit(0))).alias("origin"),
        station(F.get("k", F.floor(F.size("k") / 2).cast("int"))).alias("via"),
        station(F.element_at("k", -1)).alias("destination"),
        (F.col("start_min") + F.get("k", F.lit(0))["departure_min"]).alias("start_min"),
    )


def stop_time_order_check(trips: DataFrame, all_runs: DataFrame) -> DataFrame:
    """Trips whose times go backwards; first offending stop_sequence.

    The start of a trip moves all its times alike, so each run is checked once.
    """
    before = lambda i: F.get("k", i - 1)["departure_min"]
    backwards = lambda c, i: (c["departure_min"] < c["time_min"]) | F.coalesce(c["time_min"] < before(i), F.lit(False))
    first = F.array_min(F.transform("k", lambda c, i: F.when(backwards(c, i), c["seq"])))
    bad = all_runs.select(*RUN_KEY, kept_calls().alias("k")).select(*RUN_KEY, first.alias("first_bad_sequence")).filter("first_bad_sequence is not null")
    return trips.select("trip_id", *RUN_KEY).join(bad, RUN_KEY).select("trip_id", "first_bad_sequence")
