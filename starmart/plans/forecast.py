"""Monthly revenue per genre for a coming year, learned from the years before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM, money_sum


def monthly_revenue(fact: DataFrame, dim_date: DataFrame, bridge: DataFrame) -> DataFrame:
    """Revenue per genre, year and month with sales; null if none of the month's sales has a value."""
    per_track = (
        fact.join(F.broadcast(dim_date.select("dateId", "year", "month")), "dateId")
        .groupBy(F.col("dim_tracks_trackId").alias("dim_track_trackId"), "year", "month")
        .agg(money_sum(F.col("Total")).alias("revenue"))
    )
    return (per_track.join(bridge, "dim_track_trackId").groupBy(F.col("dim_genre_genreId").alias("genreId"), "year", "month")
            .agg(money_sum(F.col("revenue")).alias("revenue")))


def _best_window(past: DataFrame, year: int) -> int:
    """How many years to average: the number that would have forecast the last past year best over all genres."""
    first = past.agg(F.min("year")).first()[0]
    windows = range(1, year - 1 - first + 1) if first is not None else ()
    if not windows:
        return 1

    def total(start: int, end: int):
        return F.coalesce(F.sum(F.when(F.col("year").between(start, end), F.col("revenue"))), F.lit(0)).cast(MONEY_SUM)

    last = total(year - 1, year - 1)
    misses = past.groupBy("genreId").agg(  # compared as whole multiples, so that no rounding decides
        *(F.abs(last * w - total(year - 1 - w, year - 2)).cast(MONEY_SUM).alias(f"w{w}") for w in windows))
    errors = misses.agg(*(F.sum(f"w{w}").alias(f"w{w}") for w in windows)).first()
    return min(windows, key=lambda w: (errors[f"w{w}"] / w, -w))


def _seasons(past: DataFrame) -> DataFrame:
    """Each month's revenue over all genres against its year's mean month, drawn towards 1 as far as it looks like chance."""
    months = past.groupBy("year", "month").agg(F.sum("revenue").cast("double").alias("revenue"))
    means = months.groupBy("year").agg((F.sum("revenue") / 12).alias("mean")).where("mean > 0")
    by_month = (months.join(means, "year").groupBy("month")
                .agg(F.avg(F.col("revenue") / F.col("mean")).alias("ratio"),
                     (F.var_samp(F.col("revenue") / F.col("mean")) / F.count("*")).alias("chance")))
    spread = by_month.agg(F.var_samp("ratio").alias("spread"), F.avg("chance").alias("chance"))
    kept = F.coalesce(F.greatest(F.lit(0.0), 1 - F.col("chance") / F.nullif("spread", F.lit(0.0))), F.lit(0.0))
    return by_month.select("month", "ratio").join(F.broadcast(spread.select(kept.alias("kept"))), F.lit(True)).select(
        "month", (1 + F.col("kept") * (F.col("ratio") - 1)).alias("season"))


def fit(monthly: DataFrame, year: int) -> DataFrame:
    """The model for ``year``: genreId, month, level, season and forecast, from earlier years alone.

    A genre's level is its mean month over the latest years; how many of them
    count is settled by forecasting the last past year from those before it. The
    season is one factor per month for all genres. It departs from 1 only as far
    as months differ more between each other than from year to year. Every
    genre with a past sale gets twelve rows.
    """
    past = monthly.where(F.col("year") < year)
    window = _best_window(past, year)
    recent = F.when(F.col("year") >= year - window, F.col("revenue"))
    levels = past.groupBy("genreId").agg(
        (F.coalesce(F.sum(recent), F.lit(0)).cast("double") / (12 * window)).alias("level"))
    months = levels.select("genreId", "level", F.explode(F.expr("sequence(1L, 12L)")).alias("month"))
    season = F.round(F.coalesce("season", F.lit(1.0)), 9)  # the order of a sum may change its last digits
    return (months.join(F.broadcast(_seasons(past)), "month", "left")
            .select("genreId", "month", "level", season.alias("season"), (F.col("level") * season).alias("forecast")))


def _sold(monthly: DataFrame, year: int, name: str) -> DataFrame:
    return monthly.where(F.col("year") == year).select("genreId", "month", F.col("revenue").alias(name))


def compare(model: DataFrame, monthly: DataFrame, genres: DataFrame, year: int) -> DataFrame:
    """The forecast for each genre and month beside the revenue of ``year``, 0 where nothing was sold."""
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    return (model.join(genres, "genreId").join(_sold(monthly, year, "revenue"), ["genreId", "month"], "left")
            .select("genreId", "genre_name", "month", revenue.alias("revenue"), "forecast"))


def total_errors(forecast: DataFrame, monthly: DataFrame, year: int) -> DataFrame:
    """One row: the summed absolute error of the forecast, and of repeating each month of the year before."""
    before = F.coalesce("before", F.lit(0))
    return forecast.join(_sold(monthly, year - 1, "before"), ["genreId", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("revenue"))).alias("forecast_error"),
        F.sum(F.abs(before - F.col("revenue"))).cast("double").alias("repeat_error"))
