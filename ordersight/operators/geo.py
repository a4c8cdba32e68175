"""Zip-prefix centroids and geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.quantiles import approx_quantiles, exact_quantiles

ZIP = "geolocation_zip_code_prefix"


def _coords_long(points: DataFrame) -> DataFrame:
    """One row per point and coordinate: (zip, axis, value)."""
    return points.select(
        F.col(ZIP).alias("zip_code_prefix"),
        F.explode(F.array(
            F.struct(F.lit("lat").alias("axis"), F.col("geolocation_lat").alias("value")),
            F.struct(F.lit("lng").alias("axis"), F.col("geolocation_lng").alias("value")),
        )).alias("c")).select("zip_code_prefix", "c.axis", "c.value")


def _wide(per_axis: DataFrame) -> DataFrame:
    return per_axis.groupBy("zip_code_prefix").agg(
        F.max(F.when(F.col("axis") == "lat", F.col("q"))).alias("lat"),
        F.max(F.when(F.col("axis") == "lng", F.col("q"))).alias("lng"))


def zip_centroids(points: DataFrame) -> DataFrame:
    """Exact median latitude and longitude per zip prefix, taken separately
    over non-null values; every stored point counts.  A zip whose values are
    all null gets nulls."""
    medians = exact_quantiles(_coords_long(points), ["zip_code_prefix", "axis"], "value",
                              [0.5], names=["q"])
    zips = points.select(F.col(ZIP).alias("zip_code_prefix")).distinct()
    return zips.join(_wide(medians), "zip_code_prefix", "left").select("zip_code_prefix", "lat", "lng")


def zip_centroids_in_bounds(points: DataFrame, lo: float = -34.0, hi: float = 6.0) -> DataFrame:
    """As ``zip_centroids`` over points with lo < latitude < hi only; zips
    without such a point are absent."""
    lat = F.col("geolocation_lat")
    kept = points.where((lat > lo) & (lat < hi))
    medians = exact_quantiles(_coords_long(kept), ["zip_code_prefix", "axis"], "value",
                              [0.5], names=["q"])
    zips = kept.select(F.col(ZIP).alias("zip_code_prefix")).distinct()
    return zips.join(_wide(medians), "zip_code_prefix", "left").select("zip_code_prefix", "lat", "lng")


def approx_zip_centroids(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate medians per zip with at least one coordinate."""
    med = approx_quantiles(_coords_long(points), ["zip_code_prefix", "axis"], "value",
                           [0.5], names=["q"], accuracy=accuracy)
    return _wide(med).select("zip_code_prefix", "lat", "lng")


def geocode(df: DataFrame, centroids: DataFrame, zip_col: str, lat_out: str,
            lng_out: str) -> DataFrame:
    """Attach the centroid of ``zip_col`` (left join; unknown zips get nulls)."""
    c = centroids.select(F.col("zip_code_prefix").alias(zip_col),
                         F.col("lat").alias(lat_out), F.col("lng").alias(lng_out))
    return df.join(c, zip_col, "left")
