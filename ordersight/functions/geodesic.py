"""Geodesic distance on the WGS-84 ellipsoid as native Spark expressions.

Vincenty's inverse formula (Vincenty 1975).  Each iteration of the longitude
fixed point is one projection that reads the previous iteration's value as a
column, so the expression tree stays linear in the number of iterations
instead of growing exponentially when Catalyst inlines it; common
sub-expressions within an iteration are shared by code generation.  The
error shrinks by about the flattening (1/298) per iteration, so eight
iterations converge to 1e-12 rad for all but nearly antipodal pairs.  Pairs
that have not converged after the last iteration (nearly antipodal points)
fall back to the spherical distance.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
MEAN_RADIUS_KM = 6371.0088

ITERATIONS = 8
TOLERANCE = 1e-12
_RAD = math.pi / 180.0


def _terms(lam: Column, su1: Column, cu1: Column, su2: Column, cu2: Column) -> dict[str, Column]:
    """sin(sigma), cos(sigma), sigma, sin(alpha), cos^2(alpha), cos(2 sigma_m)."""
    sin_l, cos_l = F.sin(lam), F.cos(lam)
    sin_s = F.sqrt((cu2 * sin_l) ** 2 + (cu1 * su2 - su1 * cu2 * cos_l) ** 2)
    cos_s = su1 * su2 + cu1 * cu2 * cos_l
    sigma = F.atan2(sin_s, cos_s)
    sin_a = F.when(sin_s == 0, F.lit(0.0)).otherwise(cu1 * cu2 * sin_l / sin_s)
    cos2a = 1 - sin_a * sin_a
    cos2sm = F.when(cos2a == 0, F.lit(0.0)).otherwise(cos_s - 2 * su1 * su2 / cos2a)
    return {"sin_s": sin_s, "cos_s": cos_s, "sigma": sigma, "sin_a": sin_a,
            "cos2a": cos2a, "cos2sm": cos2sm}


def geodesic_km(df: DataFrame, lat1: str, lng1: str, lat2: str, lng2: str,
                out: str) -> DataFrame:
    """Add column ``out``: distance in km between two points, null if any
    coordinate is null, 0 for equal points.

    The iterations are one SQL statement of chained CTEs over a temporary
    view, so the whole chain is analysed once instead of once per step.
    """
    spark = df.sparkSession
    view = f"__geodesic_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(geodesic_sql(view, df.columns, lat1, lng1, lat2, lng2, out))
    finally:
        spark.catalog.dropTempView(view)


def geodesic_sql(view: str, columns, lat1: str, lng1: str, lat2: str, lng2: str, out: str,
                 iterations: int = ITERATIONS) -> str:
    """Spark SQL adding ``out`` (km) to the rows of ``view``."""
    keep = ", ".join(f"`{c}`" for c in columns)
    f = repr(WGS84_F)
    rad = repr(_RAD)
    a, b = repr(WGS84_A), repr(WGS84_B)
    p1, q1, p2, q2 = (f"`{c}`" for c in (lat1, lng1, lat2, lng2))

    def terms(lam: str) -> dict[str, str]:
        sin_s = (f"sqrt(power(__cu2 * sin({lam}), 2) + "
                 f"power(__cu1 * __su2 - __su1 * __cu2 * cos({lam}), 2))")
        cos_s = f"(__su1 * __su2 + __cu1 * __cu2 * cos({lam}))"
        sin_a = f"(CASE WHEN {sin_s} = 0 THEN 0.0 ELSE __cu1 * __cu2 * sin({lam}) / {sin_s} END)"
        return {"sin_s": sin_s, "cos_s": cos_s, "sin_a": sin_a}

    steps = [f"""__g0 AS (SELECT {keep},
        sin(atan((1 - {f}) * tan({p1} * {rad}))) AS __su1,
        cos(atan((1 - {f}) * tan({p1} * {rad}))) AS __cu1,
        sin(atan((1 - {f}) * tan({p2} * {rad}))) AS __su2,
        cos(atan((1 - {f}) * tan({p2} * {rad}))) AS __cu2,
        ({q2} - {q1}) * {rad} AS __L, ({q2} - {q1}) * {rad} AS __lam,
        CAST(NULL AS DOUBLE) AS __prev FROM {view})"""]
    fixed = "__su1, __cu1, __su2, __cu2, __L"
    for i in range(iterations):
        t = terms("__lam")
        steps.append(f"""__t{i} AS (SELECT {keep}, {fixed}, __lam, {t['sin_s']} AS __sin_s,
            {t['cos_s']} AS __cos_s, {t['sin_a']} AS __sin_a FROM __g{i})""")
        steps.append(f"""__u{i} AS (SELECT {keep}, {fixed}, __lam, __sin_s, __cos_s, __sin_a,
            atan2(__sin_s, __cos_s) AS __sigma, 1 - __sin_a * __sin_a AS __cos2a,
            CASE WHEN 1 - __sin_a * __sin_a = 0 THEN 0.0
                 ELSE __cos_s - 2 * __su1 * __su2 / (1 - __sin_a * __sin_a) END AS __cos2sm
            FROM __t{i})""")
        cc = f"({f} / 16 * __cos2a * (4 + {f} * (4 - 3 * __cos2a)))"
        steps.append(f"""__g{i + 1} AS (SELECT {keep}, {fixed},
            __L + (1 - {cc}) * {f} * __sin_a * (__sigma + {cc} * __sin_s *
                (__cos2sm + {cc} * __cos_s * (-1 + 2 * __cos2sm * __cos2sm))) AS __lam,
            __lam AS __prev FROM __u{i})""")
    t = terms("__lam")
    steps.append(f"""__fa AS (SELECT {keep}, {fixed}, __lam, __prev, {t['sin_s']} AS __sin_s,
        {t['cos_s']} AS __cos_s, {t['sin_a']} AS __sin_a FROM __g{iterations})""")
    steps.append(f"""__fb AS (SELECT *, atan2(__sin_s, __cos_s) AS __sigma,
        1 - __sin_a * __sin_a AS __cos2a,
        CASE WHEN 1 - __sin_a * __sin_a = 0 THEN 0.0
             ELSE __cos_s - 2 * __su1 * __su2 / (1 - __sin_a * __sin_a) END AS __cos2sm FROM __fa)""")
    u2 = f"(__cos2a * ({a} * {a} - {b} * {b}) / ({b} * {b}))"
    big_a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    big_b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    d_sigma = (f"({big_b} * __sin_s * (__cos2sm + {big_b} / 4 * (__cos_s * (-1 + 2 * __cos2sm * __cos2sm)"
               f" - {big_b} / 6 * __cos2sm * (-3 + 4 * __sin_s * __sin_s) * (-3 + 4 * __cos2sm * __cos2sm))))")
    hav = (f"2 * {MEAN_RADIUS_KM} * asin(least(1.0, sqrt(power(sin(({p2} - {p1}) * {rad} / 2), 2) + "
           f"cos({p1} * {rad}) * cos({p2} * {rad}) * power(sin(({q2} - {q1}) * {rad} / 2), 2))))")
    dist = f"""CASE WHEN {p1} IS NULL OR {q1} IS NULL OR {p2} IS NULL OR {q2} IS NULL THEN CAST(NULL AS DOUBLE)
        WHEN __sin_s = 0 THEN 0.0
        WHEN abs(__lam - __prev) <= {TOLERANCE} THEN {b} * {big_a} * (__sigma - {d_sigma}) / 1000.0
        ELSE {hav} END"""
    return "WITH " + ",\n".join(steps) + f"\nSELECT {keep}, {dist} AS `{out}` FROM __fb"


def _haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    dlat = (lat2 - lat1) * _RAD
    dlng = (lng2 - lng1) * _RAD
    h = F.sin(dlat / 2) ** 2 + F.cos(lat1 * _RAD) * F.cos(lat2 * _RAD) * F.sin(dlng / 2) ** 2
    return 2 * MEAN_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
