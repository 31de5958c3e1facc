"""Route shapes from stored journey-planner answers.

Shapes are requested once per shape, for one representative trip.  The
answers are XML documents stored in a table; they are checked for
well-formedness with ``from_xml`` (malformed ones are quarantined) and only
well-formed ones are read with XPath, so a broken answer never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.text import clock
from railyard.plans.timetable import RUN_KEY, kept_calls, named_shape, trip_stations, with_calls

# Parse-check schema: only the corrupt-record column matters.
_XML_CHECK_SCHEMA = "_changes string, _corrupt_record string"
_XML_CHECK_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

FIRST_ROUTE = "(//itdRoute)[1]"
CHANGES_XPATH = FIRST_ROUTE + "/@changes"
COORDS_XPATH = FIRST_ROUTE + "/descendant::itdCoordinateString[1]"
DESTINATION_XPATH = FIRST_ROUTE + "/descendant::itdMeansOfTransport[1]/@destination"
# A coordinate text of this many characters or fewer is not a coordinate.
MIN_COORD_CHARS = 5


def with_shape_ids(trips: DataFrame, all_runs: DataFrame) -> DataFrame:
    """The trip table with ``shape_id``: route and timing pattern, or where one is missing the smallest id of the trips with the same stops.

    Only the trips of the second kind are matched with their stops, and those once for each run.
    """
    named = trips.withColumn("shape_id", named_shape())
    others = named.filter("shape_id is null")
    first = others.filter("n_calls > 0").groupBy(*RUN_KEY).agg(F.min("trip_id").alias("first"))
    stop = lambda c: F.concat_ws(":", F.length(c["stop_id"]).cast("string"), c["stop_id"])
    digests = all_runs.filter("n_calls > 0").select(*RUN_KEY, F.sha2(F.array_join(F.transform(kept_calls(), stop), ","), 256).alias("stops"))
    stops = first.join(digests, RUN_KEY)
    groups = stops.groupBy("stops").agg(F.min("first").alias("group"))
    grouped = others.join(stops.join(groups, "stops").select(*RUN_KEY, "group"), RUN_KEY, "left")
    return named.filter("shape_id is not null").unionByName(grouped.withColumn("shape_id", F.col("group")).select(*named.columns))


def shape_assignment(trips: DataFrame) -> DataFrame:
    """Shape id per trip with stop times and one representative per shape."""
    t = trips.filter("n_calls > 0").select("trip_id", "shape_id")
    reps = t.groupBy("shape_id").agg(F.min("trip_id").alias("rep"))
    return t.join(reps, "shape_id").select(
        "trip_id", "shape_id", (F.col("trip_id") == F.col("rep")).alias("is_representative")
    )


def representative_dates(trips: DataFrame, service_dates: DataFrame) -> DataFrame:
    return trips.select("trip_id", "service_id").join(service_dates, "service_id", "inner").select(
        "trip_id", "service_id", "date"
    )


def shape_requests(trips: DataFrame, service_dates: DataFrame, all_runs: DataFrame) -> DataFrame:
    """One request per shape, for its representative trip.

    The representatives are picked first, so that only their calls and dates are looked up.

    A departure after midnight moves to the next day, its hour without a
    leading zero.
    """
    rep = F.min(F.struct("trip_id", "service_id", "start_min", "n_calls", *RUN_KEY)).alias("rep")
    reps = trips.filter("n_calls > 0").groupBy("shape_id").agg(rep).select("shape_id", "rep.*")
    j = trip_stations(with_calls(reps, all_runs), ["shape_id", "service_id"]).join(service_dates, "service_id")
    minutes = F.col("start_min")
    late = minutes >= 24 * 60
    return j.select(
        "shape_id",
        "trip_id",
        "origin",
        "via",
        "destination",
        F.when(late, F.date_add("date", 1)).otherwise(F.col("date")).alias("date"),
        F.when(late, F.regexp_replace(clock(minutes - 24 * 60), "^0", "")).otherwise(clock(minutes)).alias("time"),
    )


# Fixed query parameters of a planner request, in the order they are sent:
# departure at the given time, stop names as locations, WGS84 decimal degrees
# as one coordinate string, and direct trips only.
REQUEST_FIXED_PARAMS = (
    "itdTripDateTimeDepArr=dep",
    "locationServerActive=1",
    "coordOutputFormat=WGS84[DD.dddddd]",
    "coordListOutputFormat=STRING",
    "ptOptionsActive=1",
    "maxChanges=0",
)


def request_table(requests: DataFrame, endpoint: str, stop_prefix: str = "") -> DataFrame:
    """The requests with the planner's parameters and the complete URL, for a fetcher outside Spark.

    Planners often want a region's prefix before station numbers.
    """
    named = requests.select(
        "shape_id",
        "trip_id",
        *[F.concat(F.lit(stop_prefix), F.col(c)).alias(f"name_{c}") for c in ("origin", "via", "destination")],
        F.date_format("date", "yyyyMMdd").alias("itd_date"),
        F.col("time").alias("itd_time"),
    )
    stop = lambda kind: F.concat(F.lit(f"type_{kind}=stop&name_{kind}="), F.col(f"name_{kind}"))
    url = F.concat_ws(
        "&",
        F.concat(F.lit(f"{endpoint}?itdDate="), F.col("itd_date")),
        F.concat(F.lit("itdTime="), F.col("itd_time")),
        *map(F.lit, REQUEST_FIXED_PARAMS[:2]),
        stop("origin"),
        stop("destination"),
        stop("via"),
        *map(F.lit, REQUEST_FIXED_PARAMS[2:]),
    )
    return named.withColumn("url", url)


# What may stand before the first element of a document.
XML_PROLOG = r"^\s*(<\?xml[^>]*\?>)?\s*(<!DOCTYPE[^>]*>)?"


def checked_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``well_formed`` and, for those, changes of the first route.

    The parser stops at the end of an element, so the document is checked
    inside another one: nothing may follow its only element.
    """
    wrapped = F.concat(F.lit("<whole>"), F.regexp_replace("xml", XML_PROLOG, ""), F.lit("</whole>"))
    parsed = responses.withColumn("__w", wrapped).withColumn("__p", F.from_xml("__w", _XML_CHECK_SCHEMA, _XML_CHECK_OPTIONS))
    alone = "xpath_boolean(__w, 'count(/whole/*) = 1 and not(/whole/text()[normalize-space()])')"
    ok = F.when(F.col("__w").isNotNull() & F.col("__p._corrupt_record").isNull(), F.expr(alone)).otherwise(F.lit(False))
    return parsed.select(
        "shape_id",
        "xml",
        ok.alias("well_formed"),
        F.when(ok, F.expr(f"xpath_string(xml, '{CHANGES_XPATH}')")).alias("changes"),
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """One document per shape: the smallest usable one as text."""
    c = checked_responses(responses).filter(F.col("well_formed") & (F.col("changes") == "0"))
    return c.groupBy("shape_id").agg(F.min("xml").alias("xml"))


def shape_points(usable: DataFrame) -> DataFrame:
    coords = F.expr(f"xpath_string(xml, '{COORDS_XPATH}')")
    tokens = usable.select("shape_id", F.posexplode(F.split(coords, " ")).alias("seq", "token"))
    parts = tokens.select("shape_id", "seq", F.split("token", ",").alias("p"))
    lon, lat = F.get(F.col("p"), 0), F.get(F.col("p"), 1)
    ok = (F.length(lon) >= MIN_COORD_CHARS) & (F.length(lat) >= MIN_COORD_CHARS)
    pts = parts.filter(F.coalesce(ok, F.lit(False))).select(
        "shape_id",
        F.expr("try_cast(p[1] as double)").alias("shape_pt_lat"),
        F.expr("try_cast(p[0] as double)").alias("shape_pt_lon"),
        F.col("seq").cast("int").alias("shape_pt_sequence"),
    )
    return pts


def shape_headsigns(usable: DataFrame) -> DataFrame:
    return usable.select("shape_id", F.expr(f"xpath_string(xml, '{DESTINATION_XPATH}')").alias("headsign"))


def malformed_responses(responses: DataFrame) -> DataFrame:
    return checked_responses(responses).filter(~F.col("well_formed")).select("shape_id", "xml")


def apply_shapes(trips: DataFrame, headsigns: DataFrame) -> DataFrame:
    h = headsigns.select(F.col("shape_id"), F.nullif(F.col("headsign"), F.lit("")).alias("planner_headsign"))
    return trips.join(h, "shape_id", "left").select(
        "route_id",
        "service_id",
        "trip_id",
        F.coalesce("trip_headsign", "planner_headsign").alias("trip_headsign"),
        "trip_short_name",
        "direction_id",
        "block_id",
        "shape_id",
    )
