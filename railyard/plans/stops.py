"""Stops: parent stations, platforms and standalone stops.

Child tables (names, zones, coordinates, platforms) are first reduced to one
row per owner with partial aggregates (lowest array index wins, zones are
concatenated in index order), and only then joined to the stations, so no
join fans out.  Child rows belong to a station through its ``_AutoKey_`` and
the input the station was loaded from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.geodesy import SUPPORTED_PLANS, to_wgs84
from railyard.operators.keep_last import keep_last
from railyard.sources.export_files import Staging

STOP_COLUMNS = ["stop_id", "stop_name", "stop_lat", "stop_lon", "zone_id", "location_type", "parent_station"]
FIX_MARK = "_KOORDFIX!"


def stations(stg: Staging) -> DataFrame:
    """Winning Stop row per station number (last in load order)."""
    rows = stg.table("Stop").filter(F.col("hstnr").isNotNull())
    return keep_last(rows, ["hstnr"], ["file", "line_no"]).select(
        "hstnr", "auto_key", "input", "hstname"
    )


def stop_names(stg: Staging, st: DataFrame) -> DataFrame:
    alt = (
        stg.table("Stop_bzn")
        .filter(F.col("hstohne").isNotNull())
        .groupBy(F.col("fk_key").alias("auto_key"), "input")
        .agg(F.min_by("hstohne", "arr_idx").alias("hstohne"))
    )
    j = st.join(alt, ["auto_key", "input"], "left")
    return j.select("hstnr", F.coalesce(F.nullif("hstname", F.lit("")), F.col("hstohne")).alias("stop_name"))


def stop_zones(stg: Staging, st: DataFrame) -> DataFrame:
    zones = (
        stg.table("Stop_tzonen")
        .filter(F.col("tzonen").isNotNull())
        .groupBy(F.col("fk_key").alias("auto_key"), "input")
        .agg(F.array_sort(F.collect_list(F.struct("arr_idx", "tzonen"))).alias("z"))
        .select("auto_key", "input", F.array_join(F.transform("z", lambda e: e["tzonen"]), "").alias("zone_id"))
    )
    return st.join(zones, ["auto_key", "input"], "left").select("hstnr", "zone_id")


def _owner_coordinates(coords: DataFrame) -> DataFrame:
    """Per owner (fk_key, input): chosen supported coordinate and flags."""
    supported = F.col("plan").isin(*SUPPORTED_PLANS)
    return coords.groupBy(F.col("fk_key").alias("owner_key"), "input").agg(
        F.min_by(F.struct("plan", "x", "y"), F.when(supported, F.col("arr_idx"))).alias("c"),
        F.max(supported.cast("int")).alias("any_supported"),
    ).select(
        "owner_key",
        "input",
        F.when(F.col("any_supported") == 1, F.col("c.plan")).alias("plan"),
        F.when(F.col("any_supported") == 1, F.col("c.x")).alias("x"),
        F.when(F.col("any_supported") == 1, F.col("c.y")).alias("y"),
        F.lit(True).alias("has_coord"),
    )


def platforms(stg: Staging, st: DataFrame) -> DataFrame:
    """Platforms and entrances of winning stations."""
    p = stg.table("Stop_hst_steig").select(
        F.col("fk_key").alias("auto_key"), "input", "arr_idx", F.col("auto_key").alias("platform_key"), "steig"
    )
    p = p.join(st.select("hstnr", "auto_key", "input"), ["auto_key", "input"], "inner")
    return p


def owners(stg: Staging) -> DataFrame:
    """Every station and platform that can become a stop, with its coordinate.

    Entrances have a position, but never become stops.

    Columns: stop_id, hstnr, kind ('parent', 'platform', 'entrance', 'standalone'),
    stop_name, zone_id, plan, x, y, has_coord, parent_station.
    """
    st = stations(stg)
    names = stop_names(stg, st)
    zones = stop_zones(stg, st)
    plats_all = platforms(stg, st)
    has_plat = plats_all.select("hstnr").distinct().withColumn("has_platform", F.lit(True))
    plats = plats_all.filter(F.col("steig").isNotNull())
    plats = plats.groupBy("hstnr", "steig").agg(F.min_by(F.struct("platform_key", "input"), "arr_idx").alias("p")).select(
        "hstnr", "steig", F.col("p.platform_key").alias("platform_key"), F.col("p.input").alias("input")
    )
    st_coords = _owner_coordinates(stg.table("Stop_hst_koord"))
    pl_coords = _owner_coordinates(stg.table("StopPlatformKoord"))

    base = (
        st.join(names, "hstnr", "left")
        .join(zones, "hstnr", "left")
        .join(has_plat, "hstnr", "left")
    )
    station_rows = base.join(
        st_coords, (base.auto_key == st_coords.owner_key) & (base.input == st_coords.input), "left"
    ).select(
        F.col("hstnr").cast("string").alias("stop_id"),
        "hstnr",
        F.when(F.col("has_platform"), F.lit("parent")).otherwise(F.lit("standalone")).alias("kind"),
        "stop_name",
        "zone_id",
        "plan",
        "x",
        "y",
        F.coalesce(F.col("has_coord"), F.lit(False)).alias("has_coord"),
        F.lit(None).cast("string").alias("parent_station"),
    )
    pj = plats.join(base.select("hstnr", "stop_name", "zone_id"), "hstnr", "inner")
    platform_rows = pj.join(
        pl_coords, (pj.platform_key == pl_coords.owner_key) & (pj.input == pl_coords.input), "left"
    ).select(
        F.concat(F.col("hstnr").cast("string"), F.col("steig")).alias("stop_id"),
        "hstnr",
        F.when(F.lower("steig").startswith("eing"), F.lit("entrance")).otherwise(F.lit("platform")).alias("kind"),
        "stop_name",
        "zone_id",
        "plan",
        "x",
        "y",
        F.coalesce(F.col("has_coord"), F.lit(False)).alias("has_coord"),
        F.col("hstnr").cast("string").alias("parent_station"),
    )
    return station_rows.unionByName(platform_rows)


def located_owners(own: DataFrame) -> DataFrame:
    """Owners with a supported coordinate, converted to WGS84."""
    return to_wgs84(own.filter(F.col("plan").isNotNull()), lat="stop_lat", lon="stop_lon")


def stop_coordinates(located: DataFrame) -> DataFrame:
    return located.select("stop_id", "plan", "stop_lat", "stop_lon")


def build_stops(located: DataFrame) -> DataFrame:
    missing = F.col("x").isNull() | F.col("y").isNull()
    name = (
        F.when(missing & (F.col("kind") == "standalone"), F.concat(F.col("stop_id"), F.lit(FIX_MARK)))
        .when(missing, F.concat(F.coalesce(F.col("stop_name"), F.lit("")), F.lit(FIX_MARK)))
        .otherwise(F.col("stop_name"))
    )
    return located.filter("kind <> 'entrance'").select(
        "stop_id",
        name.alias("stop_name"),
        F.when(~missing, F.col("stop_lat")).alias("stop_lat"),
        F.when(~missing, F.col("stop_lon")).alias("stop_lon"),
        "zone_id",
        F.when(F.col("kind") == "parent", 1).otherwise(0).alias("location_type"),
        "parent_station",
    )


def flagged_stops(own: DataFrame) -> DataFrame:
    reason = (
        F.when(~F.col("has_coord"), F.lit("no_coordinate"))
        .when(F.col("plan").isNull(), F.lit("no_supported_system"))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("missing_value"))
    )
    return own.filter("kind <> 'entrance'").select("stop_id", "hstnr", reason.alias("reason")).filter(F.col("reason").isNotNull())


def used_stops(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Stops some trip calls at, plus the parents of such platforms."""
    called = stop_times.select("stop_id").distinct()
    direct = stops.join(called, "stop_id", "left_semi")
    parents = direct.filter((F.col("location_type") == 0) & F.col("parent_station").isNotNull()).select(
        F.col("parent_station").alias("stop_id")
    ).distinct()
    via_parent = stops.join(parents, "stop_id", "left_semi")
    return direct.unionByName(via_parent).distinct()
