"""Guaranteed transfers and vehicle blocks.

A transfer rule names a feeder (line, direction, day type, station, arrival
window) and an onward side (line, direction, day type, station, latest
minute).  Arrivals are an equi-join with a range condition over the stop
events: line key, direction and day type are columns of the events, so no
prefix of an id has to be matched.  The first onward event of an arrival is
looked up in time order, so pairs of arrivals and events are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators.components import connected_components

# Day type 'A' (daily) stands for these day types when matching transfers.
DAILY_EXPANSION = ("0", "2", "3")
# Day type without transfer support.
UNSUPPORTED_DAY = "1"

RULE_KEY = ["file", "line_no", "from_day", "to_day"]


def _line(col):
    return F.when(F.length(col) <= 5, F.concat(col, F.lit("_"))).otherwise(col)


def _days(col):
    return F.when(col == "A", F.array(*[F.lit(d) for d in DAILY_EXPANSION])).otherwise(F.array(col))


def rule_rows(protection: DataFrame) -> DataFrame:
    """Every rule with normalised line keys (one row per rule)."""
    return protection.select(
        "file",
        "line_no",
        F.col("hst_nr_an").alias("from_station"),
        _line(F.col("linie_erg_an")).alias("from_line"),
        F.col("richt_an").alias("from_dir"),
        F.col("wttyp_an").alias("from_wttyp"),
        F.col("zeit_von_an").cast("int").alias("from_min"),
        F.col("zeit_bis_an").cast("int").alias("to_min_arr"),
        F.col("hst_nr_ab").alias("to_station"),
        _line(F.col("linie_erg_ab")).alias("to_line"),
        F.col("richt_ab").alias("to_dir"),
        F.col("wttyp_ab").alias("to_wttyp"),
        F.col("zeit_bis_ab").cast("int").alias("until_min"),
        F.col("sitz_blb").isin("Y", "y").alias("seated"),
    )


def transfer_rules(protection: DataFrame) -> DataFrame:
    rules = rule_rows(protection)
    ex = rules.withColumn("from_day", F.explode(_days(F.col("from_wttyp")))).withColumn(
        "to_day", F.explode(_days(F.col("to_wttyp")))
    )
    ex = ex.filter((F.col("from_day") != UNSUPPORTED_DAY) & (F.col("to_day") != UNSUPPORTED_DAY))
    return ex.select(
        "file",
        "line_no",
        "from_station",
        "from_line",
        "from_dir",
        "from_day",
        "from_min",
        "to_min_arr",
        "to_station",
        "to_line",
        "to_dir",
        "to_day",
        "until_min",
        "seated",
    )


def events_at_places(events: DataFrame, rules: DataFrame, side: str) -> DataFrame:
    """The events that a rule's ``side`` ("from" or "to") may name, by line, direction, day type and station.

    Few places have rules, and all other events are dropped before any shuffle.
    Trips have no station and are told by the other three.
    """
    named = {"line_key": f"{side}_line", "direction": f"{side}_dir", "day_type": f"{side}_day", "station_id": f"{side}_station"}
    named = {name: column for name, column in named.items() if name in events.columns}
    places = rules.select(*[F.col(column).cast("string").alias(name) for name, column in named.items()]).distinct()
    return events.join(F.broadcast(places), list(named), "left_semi")


def trips_of_rules(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """The trips that either side of a rule may name."""
    side = lambda name: rules.select(*[F.col(f"{name}_{end}").alias(to) for end, to in (("line", "line_key"), ("dir", "direction"), ("day", "day_type"))])
    named = side("from").unionByName(side("to")).distinct()
    return trips.join(F.broadcast(named), named.columns, "left_semi")


def transfer_arrivals(rules: DataFrame, events: DataFrame) -> DataFrame:
    """Feeder events inside a rule's arrival window.

    ``events`` are stop-time rows with trip_id, stop_id, stop_sequence,
    station_id, arrival_min, line_key, direction, day_type and service_id.
    """
    r = rules.withColumn("from_station_id", F.col("from_station").cast("string"))
    e = events.select(
        F.col("trip_id"),
        F.col("stop_id"),
        F.col("stop_sequence"),
        F.col("station_id").alias("e_station"),
        F.col("arrival_min"),
        F.col("line_key").alias("e_line"),
        F.col("direction").alias("e_dir"),
        F.col("day_type").alias("e_day"),
        F.col("service_id"),
    )
    cond = (
        (r.from_line == e.e_line)
        & (r.from_dir == e.e_dir)
        & (r.from_day == e.e_day)
        & (r.from_station_id == e.e_station)
        & (e.arrival_min >= r.from_min)
        & (e.arrival_min <= r.to_min_arr)
    )
    j = r.join(e, cond, "inner")
    return j.select(
        "file",
        "line_no",
        "from_day",
        "to_day",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_min",
        "service_id",
        "to_station",
        "to_line",
        "to_dir",
        "until_min",
        "seated",
    )


ARRIVAL_COLUMNS = ["file", "line_no", "from_day", "to_day", "trip_id", "stop_id", "arrival_min", "service_id"]


def transfer_connections(arrivals: DataFrame, events: DataFrame) -> DataFrame:
    """First onward event per feeder arrival (ties: trip_id, stop_sequence).

    Arrivals and events of a line, direction, day type, service and station are
    read in one pass from the latest minute to the earliest.  At each arrival
    the last event seen is the first one onward; where that belongs to the
    feeder trip itself, the first event of another trip after it takes its place.
    """
    place = ["line", "dir", "day", "service", "station"]
    at = Window.partitionBy(*place)
    event = F.struct(F.col("arrival_min").alias("min"), "trip_id", F.col("stop_sequence").alias("seq"), "stop_id")
    onward = events.select(
        F.col("line_key").alias("line"),
        F.col("direction").alias("dir"),
        F.col("day_type").alias("day"),
        F.col("service_id").alias("service"),
        F.col("station_id").alias("station"),
        event.alias("event"),
    )
    earlier_trip = F.lag("event.trip_id").over(at.orderBy("event"))
    opens = F.when(earlier_trip.isNull() | (earlier_trip != F.col("event.trip_id")), F.col("event"))
    feeder = F.struct(
        "file", "line_no", "from_day", "to_day", F.col("trip_id").alias("from_trip_id"), F.col("stop_id").alias("from_stop_id"), "until_min", "seated"
    )
    waiting = arrivals.select(
        F.col("to_line").alias("line"),
        F.col("to_dir").alias("dir"),
        F.col("to_day").alias("day"),
        F.col("service_id").alias("service"),
        F.col("to_station").cast("string").alias("station"),
        F.col("arrival_min").alias("minute"),
        feeder.alias("feeder"),
    )
    both = onward.withColumn("opens", opens).withColumn("minute", F.col("event.min")).unionByName(waiting, allowMissingColumns=True)
    # At the same minute events come before arrivals, so that an arrival sees them.
    backwards = at.orderBy(F.desc("minute"), F.col("feeder").isNotNull(), F.desc("event"))
    other = F.last("opens", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    pair = F.when(F.col("event").isNotNull(), F.struct("event", F.col("other")))
    seen = F.last("pair", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("other", other).withColumn("pair", pair).withColumn("seen", seen).filter("feeder is not null")
    own = F.col("seen.event.trip_id") == F.col("feeder.from_trip_id")
    chosen = found.select("feeder.*", F.when(own, F.col("seen.other")).otherwise(F.col("seen.event")).alias("to"))
    return chosen.filter("to.min <= until_min").select(
        "file",
        "line_no",
        "from_trip_id",
        "from_stop_id",
        F.col("to.trip_id").alias("to_trip_id"),
        F.col("to.stop_id").alias("to_stop_id"),
        "seated",
    ).distinct()


def build_transfers(connections: DataFrame) -> DataFrame:
    return (
        connections.filter(~F.col("seated"))
        .select("from_stop_id", "to_stop_id", F.lit(1).alias("transfer_type"), "from_trip_id", "to_trip_id")
        .distinct()
    )


def assign_blocks(arrivals: DataFrame, connections: DataFrame) -> DataFrame:
    """Block id per trip linked by stay-seated transfers.

    A block is a connected component of seated links; its id is the smallest
    trip id in it without an incoming link, or its smallest trip id if every
    trip has one.
    """
    seated = connections.filter("seated").select(F.col("from_trip_id").alias("src"), F.col("to_trip_id").alias("dst")).distinct()
    nodes = (
        arrivals.filter("seated").select(F.col("trip_id").alias("id"))
        .unionByName(seated.select(F.col("dst").alias("id")))
        .distinct()
    )
    comp = connected_components(nodes, seated)
    incoming = seated.select(F.col("dst").alias("id")).distinct().withColumn("has_in", F.lit(True))
    c = comp.join(incoming, "id", "left")
    heads = c.groupBy("component").agg(
        F.min(F.when(F.col("has_in").isNull(), F.col("id"))).alias("head"),
        F.min("id").alias("smallest"),
    )
    out = comp.join(heads, "component").select(
        F.col("id").alias("trip_id"), F.coalesce("head", "smallest").alias("block_id")
    )
    return out


def block_sizes(blocks: DataFrame, trips: DataFrame) -> DataFrame:
    j = blocks.join(trips.select("trip_id", "route_id"), "trip_id", "left")
    return j.groupBy("block_id").agg(
        F.count("trip_id").cast("bigint").alias("n_trips"),
        F.countDistinct("route_id").cast("bigint").alias("n_routes"),
    )


def transfer_rule_coverage(protection: DataFrame, rules: DataFrame, arrivals: DataFrame, connections: DataFrame) -> DataFrame:
    base = protection.select("file", "line_no").distinct()
    sup = rules.select("file", "line_no").distinct().withColumn("supported", F.lit(True))
    arr = arrivals.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("arrivals"))
    con = connections.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("connected"))
    out = base.join(sup, ["file", "line_no"], "left").join(arr, ["file", "line_no"], "left").join(con, ["file", "line_no"], "left")
    return out.select(
        "file",
        "line_no",
        F.coalesce("supported", F.lit(False)).alias("supported"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce("connected", F.lit(0)).cast("bigint").alias("connected"),
    )
