"""Royalty statements: the revenue of every sale, shared among the composers its track names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM

MICROS = 1_000_000


def credited_names(credit: Column) -> Column:
    """The different names in a credit such as ``A, B & C/D``, spaces around them removed."""
    return F.array_distinct(F.filter(F.transform(F.split(credit, "[,&/]"), lambda n: F.trim(n)), lambda n: n != ""))


def _credited_sales(fact: DataFrame, track: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Dated sales with their composers: one row per track, quarter and line total, with the number of fact rows.

    Lines of one track and total earn the same shares, so they are counted before names multiply them.
    """
    credits = track.select(F.col("TrackId").alias("dim_tracks_trackId"),
                           F.coalesce(credited_names(F.col("Composer")), F.array().cast("array<string>")).alias("names"))
    quarters = F.broadcast(dim_date.select("dateId", "year", "quarter"))
    return (fact.join(quarters, "dateId").groupBy("dim_tracks_trackId", "year", "quarter", "Total").agg(F.count("*").alias("n"))
            .join(credits, "dim_tracks_trackId"))


def composer_royalties(fact: DataFrame, track: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Tracks, sale rows and amount per composer, year and quarter.

    Each of a credit's n composers earns the line total / n, rounded to
    millionths with halves away from zero.
    """
    sold = _credited_sales(fact, track, dim_date).withColumn("names_n", F.size("names").cast("decimal(10,0)"))
    micros = (F.abs("Total") * MICROS).cast("decimal(37,0)")  # whole millionths, so the division rounds once
    share = F.signum("Total").cast("decimal(1,0)") * F.call_function(
        "div", 2 * micros + F.col("names_n"), 2 * F.col("names_n")).cast("decimal(20,0)")
    return (
        sold.where("names_n > 0").withColumn("micros", share * F.col("n"))
        .select(F.explode("names").alias("composer"), "year", "quarter", "dim_tracks_trackId", "n", "micros")
        # hardly any of these rows add up before they are shuffled, so no task holds sums of them until then
        .repartition("composer", "year", "quarter", "dim_tracks_trackId")
        .groupBy("composer", "year", "quarter", "dim_tracks_trackId").agg(F.sum("n").alias("n"), F.sum("micros").alias("micros"))
        .groupBy("composer", "year", "quarter")
        .agg(F.count("*").alias("tracks"), F.sum("n").alias("sales_rows"),
             (F.sum("micros").cast("decimal(32,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(38,6)").alias("amount"))
    )


def revenue_without_composer(fact: DataFrame, track: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sale rows and revenue per year and quarter of tracks whose credit names nobody."""
    return (_credited_sales(fact, track, dim_date).where(F.size("names") == 0).groupBy("year", "quarter")
            .agg(F.sum("n").alias("sales_rows"), F.sum(F.col("Total") * F.col("n")).cast(MONEY_SUM).alias("revenue")))
