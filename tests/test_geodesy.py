"""Reprojection against an independent series (Snyder's inverse TM)."""

from __future__ import annotations

import math

import pytest

from railyard.functions.geodesy import BESSEL_A, BESSEL_INV_F, DATUM_SHIFTS, PLAN_SYSTEMS, WGS84_A, WGS84_INV_F, to_wgs84


def snyder_inverse(e, n, lon0, a, inv_f):
    """Inverse transverse Mercator, scale 1, latitude of origin 0 (USGS series)."""
    f = 1 / inv_f
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    mu = n / (a * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    p1 = (
        mu
        + (3 * e1 / 2 - 27 * e1**3 / 32) * math.sin(2 * mu)
        + (21 * e1**2 / 16 - 55 * e1**4 / 32) * math.sin(4 * mu)
        + (151 * e1**3 / 96) * math.sin(6 * mu)
        + (1097 * e1**4 / 512) * math.sin(8 * mu)
    )
    c1 = ep2 * math.cos(p1) ** 2
    t1 = math.tan(p1) ** 2
    n1 = a / math.sqrt(1 - e2 * math.sin(p1) ** 2)
    r1 = a * (1 - e2) / (1 - e2 * math.sin(p1) ** 2) ** 1.5
    d = e / n1
    lat = p1 - (n1 * math.tan(p1) / r1) * (
        d**2 / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1**2 - 9 * ep2) * d**4 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1**2 - 252 * ep2 - 3 * c1**2) * d**6 / 720
    )
    lon = lon0 + (d - (1 + 2 * t1 + c1) * d**3 / 6 + (5 - 2 * c1 + 28 * t1 - 3 * c1**2 + 8 * ep2 + 24 * t1**2) * d**5 / 120) / math.cos(p1)
    return lat, lon


def to_geocentric(lat, lon, a, inv_f):
    f = 1 / inv_f
    e2 = f * (2 - f)
    nu = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    return nu * math.cos(lat) * math.cos(lon), nu * math.cos(lat) * math.sin(lon), nu * (1 - e2) * math.sin(lat)


def from_geocentric(x, y, z, a, inv_f):
    f = 1 / inv_f
    e2 = f * (2 - f)
    p = math.hypot(x, y)
    lat = math.atan2(z, p * (1 - e2))
    for _ in range(10):
        nu = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        lat = math.atan2(z + e2 * nu * math.sin(lat), p)
    return lat, math.atan2(y, x)


def expected(plan, x, y):
    offset, lon0, fe, fn, datum = PLAN_SYSTEMS[plan]
    lat, lon = snyder_inverse(x - fe, (offset - y) - fn, math.radians(lon0), BESSEL_A, BESSEL_INV_F)
    gx, gy, gz = to_geocentric(lat, lon, BESSEL_A, BESSEL_INV_F)
    tx, ty, tz, rx, ry, rz, ppm = DATUM_SHIFTS[datum]
    rx, ry, rz = (math.radians(v / 3600) for v in (rx, ry, rz))
    s = 1 + ppm * 1e-6
    wx = tx + s * (gx - rz * gy + ry * gz)
    wy = ty + s * (rz * gx + gy - rx * gz)
    wz = tz + s * (-ry * gx + rx * gy + gz)
    lat, lon = from_geocentric(wx, wy, wz, WGS84_A, WGS84_INV_F)
    return math.degrees(lat), math.degrees(lon)


# Made-up planning coordinates inside each system's area; y is stored as
# offset minus northing.
POINTS = [
    ("NAV3", 3513000.0, 6160100.0 - 5404000.0),
    ("NBWT", 3480500.0, 6160100.0 - 5300250.0),
    ("MVTT", 2560000.0, 6160100.0 - 5520000.0),
    ("NAV4", 4470000.0, 6160100.0 - 5330000.0),
    ("NAV5", 5420000.0, 6160100.0 - 5800000.0),
    ("VVTT", 150000.0 + 12000.0, 1000000.0 - 250000.0),
    ("STVH", 750000.0 - 40000.0, 1000000.0 - 330000.0),
]


def test_reprojection_matches_independent_series(spark):
    df = spark.createDataFrame(POINTS, "plan string, x double, y double")
    got = {r.plan: (r.lat, r.lon) for r in to_wgs84(df).collect()}
    for plan, x, y in POINTS:
        lat, lon = expected(plan, x, y)
        assert got[plan][0] == pytest.approx(lat, rel=2e-7)
        assert got[plan][1] == pytest.approx(lon, rel=2e-7)


def test_unsupported_or_missing_values_give_null(spark):
    df = spark.createDataFrame([("GIP1", 1.0, 2.0), ("NAV3", None, 5.0)], "plan string, x double, y double")
    assert [(r.lat, r.lon) for r in to_wgs84(df).orderBy("plan").collect()] == [(None, None), (None, None)]
