"""How many different customers bought in any period, from stored daily summaries.

A day's summary is a sketch of its buyers. Sketches of several days merge into
that of the period, in which a customer who came back counts once. Merging a day
twice changes nothing either, so any period is covered by two overlapping spans
whose lengths are powers of two. Those spans are built by doubling, and a period of a
year costs as much as one of a week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.approx import HLL_LG_K
from starmart.plans.star_store import StarStore
from starmart.session import fresh_dir

TABLE = "daily_buyers"


def add_days(store: StarStore, fact: DataFrame, dim_date: DataFrame, part: str) -> None:
    """Store the daily summaries of newly arrived sales as one more part.

    Late sales of a stored date simply add to it, and a part that is stored already is left alone.
    """
    parts = store.parts().get(TABLE, [])
    if part in parts:
        return
    days = fact.where("dateId is not null").groupBy("dateId").agg(
        F.hll_sketch_agg("customerId", HLL_LG_K).alias("buyers")).join(dim_date.select("dateId", "date"), "dateId")
    store.write(TABLE, part, days.select("date", "buyers"))
    store.publish({TABLE: [*parts, part]})


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)  # a null sketch is an empty one


def spans(daily: DataFrame, longest: int) -> DataFrame:
    """(date, days, buyers): the merged buyers of every span of 1, 2, 4 ... days up to ``longest``, by its last date.

    There is one row per calendar date and length, whatever the number of sales.
    """
    per_date = daily.groupBy("date").agg(F.hll_union_agg("buyers").alias("buyers"))
    ends = per_date.agg(F.min("date").alias("low"), F.max("date").alias("high"))
    # spans that begin before the first sale end on later dates, and none is longer than asked for
    calendar = ends.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("date"))
    path, days = fresh_dir(daily.sparkSession, "buyer-spans"), 1
    level = calendar.join(per_date, "date", "left")
    while True:
        level.write.parquet(f"{path}/days={days}")  # or each doubling would build all shorter spans twice
        if 2 * days > longest:
            return daily.sparkSession.read.parquet(path)
        level = daily.sparkSession.read.parquet(f"{path}/days={days}")
        before = level.select(F.date_add("date", days).alias("date"), F.col("buyers").alias("earlier"))
        level = level.join(before, "date", "left").select("date", _merged(F.col("buyers"), F.col("earlier")).alias("buyers"))
        days *= 2


def active_customers(daily: DataFrame, dates: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """(date, days, customers_estimate) for the periods of each length in ``lengths`` that end with each of ``dates``."""
    asked = dates.select("date", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    span = F.lit(1)
    for power in range(1, max(lengths).bit_length()):
        span = F.when(F.col("days") >= 1 << power, 1 << power).otherwise(span)
    known = spans(daily, max(lengths))
    first = known.select(F.col("date").alias("last_end"), F.col("days").alias("span"), F.col("buyers").alias("late"))
    other = known.select(F.col("date").alias("first_end"), F.col("days").alias("span"), F.col("buyers").alias("early"))
    return (
        asked.withColumn("span", span).withColumn("last_end", F.col("date"))
        .withColumn("first_end", F.date_sub("date", F.col("days") - F.col("span")))
        .join(first, ["last_end", "span"], "left").join(other, ["first_end", "span"], "left")
        .select("date", F.col("days").cast("bigint").alias("days"), F.coalesce(F.hll_sketch_estimate(
            _merged(F.col("late"), F.col("early"))), F.lit(0)).cast("double").alias("customers_estimate"))
    )
