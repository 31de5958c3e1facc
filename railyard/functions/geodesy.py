"""Planning coordinates to WGS84 as column arithmetic.

The planning systems are transverse Mercator grids on the Bessel 1841
ellipsoid (German Gauss-Krueger zones on DHDN, Austrian zones on MGI).  A
point is converted by

1. the inverse transverse Mercator projection (Krueger series to sixth order
   in the third flattening, accurate to well below a millimetre in a zone),
2. geodetic to geocentric coordinates on Bessel,
3. a seven-parameter Helmert shift (position-vector convention) to WGS84,
4. geocentric to geodetic coordinates on WGS84 (Bowring's formula).

Everything is built from Spark math functions, so it runs inside whole-stage
code generation; the parameters come from a small broadcast table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BESSEL_A = 6377397.155
BESSEL_INV_F = 299.1528128
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

# Datum shifts to WGS84: tx, ty, tz (m), rx, ry, rz (arc seconds), scale (ppm).
DATUM_SHIFTS = {
    "DHDN": (598.1, 73.7, 418.2, 0.202, 0.045, -2.455, 6.7),
    "MGI": (577.326, 90.129, 463.919, 5.137, 1.474, 5.297, 2.4232),
}

# Supported planning systems: plan -> (northing offset, central meridian in
# degrees, false easting, false northing, datum).  Northing = offset - y.
PLAN_SYSTEMS = {
    "MVTT": (6160100.0, 6.0, 2500000.0, 0.0, "DHDN"),
    "NAV2": (6160100.0, 6.0, 2500000.0, 0.0, "DHDN"),
    "NAV3": (6160100.0, 9.0, 3500000.0, 0.0, "DHDN"),
    "NBWT": (6160100.0, 9.0, 3500000.0, 0.0, "DHDN"),
    "NAV4": (6160100.0, 12.0, 4500000.0, 0.0, "DHDN"),
    "NAV5": (6160100.0, 15.0, 5500000.0, 0.0, "DHDN"),
    "VVTT": (1000000.0, 10.0 + 20.0 / 60.0, 150000.0, -5000000.0, "MGI"),
    "STVH": (1000000.0, 16.0 + 20.0 / 60.0, 750000.0, -5000000.0, "MGI"),
}

SUPPORTED_PLANS = tuple(PLAN_SYSTEMS)

_ARCSEC = math.pi / (180.0 * 3600.0)


def _third_flattening(inv_f: float) -> float:
    f = 1.0 / inv_f
    return f / (2.0 - f)


def _inverse_coefficients(n: float) -> tuple[float, list[float], list[float]]:
    """Rectifying radius factor, beta (grid to conformal) and delta
    (conformal to geodetic latitude) series coefficients."""
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    a_factor = (1 + n2 / 4 + n4 / 64 + n6 / 256) / (1 + n)
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45 + 26 * n5 / 45 - 2854 * n6 / 675,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45 + 2704 * n5 / 315 + 2323 * n6 / 945,
        56 * n3 / 15 - 136 * n4 / 35 - 1262 * n5 / 105 + 73814 * n6 / 2835,
        4279 * n4 / 630 - 332 * n5 / 35 - 399572 * n6 / 14175,
        4174 * n5 / 315 - 144838 * n6 / 6237,
        601676 * n6 / 22275,
    ]
    return a_factor, beta, delta


def forward_coefficients(n: float) -> list[float]:
    """Alpha (conformal to grid) coefficients; used by tests of the inverse."""
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    return [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]


def plan_parameters(spark: SparkSession) -> DataFrame:
    """Small fixed table: plan, offset, lon0 (rad), fe, fn and datum shift."""
    rows = []
    for plan, (offset, lon0, fe, fn, datum) in PLAN_SYSTEMS.items():
        tx, ty, tz, rx, ry, rz, ppm = DATUM_SHIFTS[datum]
        rows.append(
            (plan, offset, math.radians(lon0), fe, fn, tx, ty, tz, rx * _ARCSEC, ry * _ARCSEC, rz * _ARCSEC, ppm * 1e-6)
        )
    return spark.createDataFrame(
        rows,
        "plan string, offset double, lon0 double, fe double, fn double, tx double, ty double, "
        "tz double, rx double, ry double, rz double, ds double",
    )


def to_wgs84(points: DataFrame, x: str = "x", y: str = "y", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add WGS84 ``lat``/``lon`` (degrees, 8 decimals) to points with a ``plan``.

    Points whose plan is not supported get NULL; NULL ``x`` or ``y`` give NULL.
    """
    spark = points.sparkSession
    params = F.broadcast(plan_parameters(spark))
    df = points.join(params, "plan", "left")
    n = _third_flattening(BESSEL_INV_F)
    a_factor, beta, delta = _inverse_coefficients(n)
    big_a = BESSEL_A * a_factor
    e2b = (2.0 - 1.0 / BESSEL_INV_F) / BESSEL_INV_F

    # 1. grid -> conformal sphere
    df = df.withColumn("__xi", ((F.col("offset") - F.col(y)) - F.col("fn")) / F.lit(big_a)).withColumn(
        "__eta", (F.col(x) - F.col("fe")) / F.lit(big_a)
    )
    xi, eta = F.col("__xi"), F.col("__eta")
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    df = df.withColumn("__xip", xi_p).withColumn("__etap", eta_p)
    chi = F.asin(F.sin("__xip") / F.cosh("__etap"))
    df = df.withColumn("__chi", chi).withColumn(
        "__lam", F.col("lon0") + F.atan2(F.sinh("__etap"), F.cos("__xip"))
    )
    phi = F.col("__chi")
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * F.col("__chi"))
    df = df.withColumn("__phi", phi)

    # 2. Bessel geodetic -> geocentric (height 0)
    sphi, cphi = F.sin("__phi"), F.cos("__phi")
    nu = F.lit(BESSEL_A) / F.sqrt(1 - F.lit(e2b) * sphi * sphi)
    df = df.withColumn("__nu", nu)
    df = (
        df.withColumn("__X", F.col("__nu") * cphi * F.cos("__lam"))
        .withColumn("__Y", F.col("__nu") * cphi * F.sin("__lam"))
        .withColumn("__Z", F.col("__nu") * (1 - F.lit(e2b)) * sphi)
    )
    # 3. Helmert, position-vector convention
    X, Y, Z = F.col("__X"), F.col("__Y"), F.col("__Z")
    s = 1 + F.col("ds")
    rx, ry, rz = F.col("rx"), F.col("ry"), F.col("rz")
    df = (
        df.withColumn("__X2", F.col("tx") + s * (X - rz * Y + ry * Z))
        .withColumn("__Y2", F.col("ty") + s * (rz * X + Y - rx * Z))
        .withColumn("__Z2", F.col("tz") + s * (-ry * X + rx * Y + Z))
    )
    # 4. geocentric -> WGS84 geodetic (Bowring)
    fw = 1.0 / WGS84_INV_F
    e2w = fw * (2 - fw)
    bw = WGS84_A * (1 - fw)
    ep2 = (WGS84_A**2 - bw**2) / bw**2
    p = F.sqrt(F.col("__X2") ** 2 + F.col("__Y2") ** 2)
    df = df.withColumn("__p", p)
    theta = F.atan2(F.col("__Z2") * F.lit(WGS84_A), F.col("__p") * F.lit(bw))
    df = df.withColumn("__th", theta)
    lat_rad = F.atan2(
        F.col("__Z2") + F.lit(ep2 * bw) * F.pow(F.sin("__th"), 3),
        F.col("__p") - F.lit(e2w * WGS84_A) * F.pow(F.cos("__th"), 3),
    )
    lon_rad = F.atan2(F.col("__Y2"), F.col("__X2"))
    df = df.withColumn(lat, F.round(F.degrees(lat_rad), 8)).withColumn(lon, F.round(F.degrees(lon_rad), 8))
    return df.select(*points.columns, lat, lon)
