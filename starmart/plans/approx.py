"""Approximate dashboard tiles: distinct buyers and line-revenue quantiles.

Distinct counts use the HLL sketch aggregate (``hll_sketch_agg``): it keeps
an exact coupon list while a group is small and switches to registers as it
grows, so a date with ten buyers is counted exactly and a genre with millions
costs one fixed-size sketch. Quantiles use ``percentile_approx`` (a
Greenwald-Khanna summary). Both merge map-side, so a genre holding a third of
all sales costs one sketch, not one task holding its rows. The settings below
keep estimates inside a 5% (distinct counts) and 1%-of-rank (quantiles) band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: relative standard error ~ 1.04 / 2**(14/2) = 0.8%,
# so the 5% bound lies more than six standard errors away.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def _with_genre(fact: DataFrame, bridge: DataFrame, genres: DataFrame, cols) -> DataFrame:
    return (
        fact.select(F.col("dim_tracks_trackId").alias("dim_track_trackId"), *cols)
        .join(bridge, "dim_track_trackId")
        .join(genres, F.col("dim_genre_genreId") == F.col("genreId"))
    )


def approx_customers_per_genre(fact: DataFrame, bridge: DataFrame, genres: DataFrame) -> DataFrame:
    return (
        _with_genre(fact, bridge, genres, ["customerId"])
        .groupBy("genre_name")
        .agg(distinct_estimate("customerId")
             .alias("customers_estimate"))
    )


def approx_line_total_quantiles(fact: DataFrame, bridge: DataFrame, genres: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("Total"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _with_genre(fact.where(F.col("Total").isNotNull()), bridge, genres, ["Total"])
        .groupBy("genre_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("genre_name", "n", F.col("q")[0].cast("double").alias("p50_total"),
                F.col("q")[1].cast("double").alias("p90_total"))
    )


def approx_daily_distinct_customers(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("dateId").isNotNull()).select("dateId", "customerId")
        .join(dim_date.select("dateId", "date"), "dateId")
        .groupBy("date")
        .agg(distinct_estimate("customerId")
             .alias("customers_estimate"))
    )
