"""The five sales reports and the chart data derived from them.

Every report takes fact rows (``starmart.plans.facts.fact_rows`` or a saved
``fact_sales``) and dimensions. When the fact rows carry a weight column ``w``
(the literal grain, see ``facts.weighted_fact_rows``) each row counts ``w``
times: counts become ``sum(w)`` and sums ``sum(w * x)``.

Scale pattern shared by all of them: the fact is first aggregated by the key
it joins on (track, employee, customer, date), with map-side partial
aggregation, and only those per-key partials meet the dimensions. Sums
distribute over join multiplicity, so a track listed ``k`` times in
``dim_tracks`` contributes ``k`` times its partial, exactly as joining every
fact row would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM, mean_cents_half_away
from starmart.operators.keys import with_row_key

COUNT_WEIGHTED = "decimal(38,0)"


def is_weighted(fact: DataFrame) -> bool:
    return "w" in fact.columns


def is_summed(fact: DataFrame) -> bool:
    """Whether ``fact`` holds sums of fact rows (see ``summed``), which the reports below read like a fact."""
    return "n" in fact.columns


def rows_measure(fact: DataFrame) -> Column:
    """Number of fact rows: count, or sum of weights."""
    if is_summed(fact):
        return F.sum("n")
    if is_weighted(fact):
        return F.sum(F.col("w")).cast(COUNT_WEIGHTED)
    return F.count(F.lit(1))


def sum_measure(fact: DataFrame, c: str, money: bool) -> Column:
    if is_summed(fact):
        return F.sum({"Quantity": "units", "Total": "revenue"}[c]).cast(MONEY_SUM if money else "bigint")
    if is_weighted(fact):
        out = F.sum(F.col(c) * F.col("w"))
        return out.cast(MONEY_SUM if money else COUNT_WEIGHTED)
    out = F.sum(F.col(c))
    return out.cast(MONEY_SUM) if money else out.cast("bigint")


def non_null_measure(fact: DataFrame, c: str) -> Column:
    """Number of non-null values of ``c`` (weighted when the fact is)."""
    if is_summed(fact):
        return F.sum("totals")
    if is_weighted(fact):
        return F.sum(F.when(F.col(c).isNotNull(), F.col("w"))).cast(COUNT_WEIGHTED)
    return F.count(F.col(c))


def genre_pairs(dim_tracks: DataFrame, bridge: DataFrame, genres: DataFrame,
                track_cols: Sequence[str] = ()) -> DataFrame:
    """(trackId, genre_name, *track_cols) with every match of tracks, bridge and genres."""
    return (
        dim_tracks.select("trackId", *track_cols)
        .join(bridge, F.col("trackId") == F.col("dim_track_trackId"), "inner")
        .join(genres, F.col("dim_genre_genreId") == F.col("genreId"), "inner")
        .select("trackId", "genre_name", *track_cols)
    )


def summed(fact: DataFrame, *keys: str | Column) -> DataFrame:
    """Fact partials per key: rows, units, revenue and non-null totals. Sums of sums are sums again."""
    return fact.groupBy(*keys).agg(
        rows_measure(fact).alias("n"),
        sum_measure(fact, "Quantity", money=False).alias("units"),
        sum_measure(fact, "Total", money=True).alias("revenue"),
        non_null_measure(fact, "Total").alias("totals"),
    )


def per_track(fact: DataFrame) -> DataFrame:
    """Fact partials per track: rows, units, revenue and non-null totals."""
    return summed(fact, F.col("dim_tracks_trackId").alias("trackId"))


def genre_track_sales_stats(fact: DataFrame, dim_tracks: DataFrame, bridge: DataFrame,
                            genres: DataFrame) -> DataFrame:
    """Units and revenue per (genre name, track name), highest revenue first."""
    units_type = COUNT_WEIGHTED if is_weighted(fact) else "bigint"
    return (
        per_track(fact)
        .join(genre_pairs(dim_tracks, bridge, genres, ["track_name"]), "trackId", "inner")
        .groupBy(F.col("genre_name").alias("Genre"), F.col("track_name").alias("Track"))
        .agg(F.sum("units").cast(units_type).alias("Total_Sales"),
             F.sum("revenue").cast(MONEY_SUM).alias("Total_Revenue"))
        .orderBy(F.desc_nulls_first("Total_Revenue"), F.asc("Genre"), F.asc("Track"))
    )


def employee_performance_stats(fact: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Sales rows and revenue per employee, employees without sales included."""
    n_type = COUNT_WEIGHTED if is_weighted(fact) else "bigint"
    per_emp = (
        fact.where(F.col("employeeId").isNotNull())
        .groupBy("employeeId")
        .agg(rows_measure(fact).alias("n"), sum_measure(fact, "Total", money=True).alias("rev"))
    )
    joined = dim_employees.join(per_emp, "employeeId", "left")
    numbered = with_row_key(joined, "Employee_ID", ("employeeId",), same_rows=dim_employees)
    return numbered.select(
        "Employee_ID",
        F.col("employee_age").alias("Age"),
        F.col("employee_nationality").alias("Nationality"),
        F.coalesce(F.col("n"), F.lit(0)).cast(n_type).alias("Total_Interactions"),
        F.col("rev").cast(MONEY_SUM).alias("Total_Revenue"),
    ).orderBy("Employee_ID")


def customer_engagement_stats(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sale rows and spending per buying customer, highest spending first."""
    per_cust = fact.groupBy("customerId").agg(
        rows_measure(fact).alias("n"), sum_measure(fact, "Total", money=True).alias("rev"))
    n_type = COUNT_WEIGHTED if is_weighted(fact) else "bigint"
    return (
        per_cust.join(dim_customers.select("customerId", "customer_nationality"), "customerId")
        .groupBy(F.col("customerId").alias("Customer_ID"),
                 F.col("customer_nationality").alias("Nationality"))
        .agg(F.sum("n").cast(n_type).alias("Total_Purchases"),
             F.sum("rev").cast(MONEY_SUM).alias("Total_Spending"))
        .orderBy(F.desc_nulls_first("Total_Spending"), F.asc("Customer_ID"))
    )


def composer_performance_stats(fact: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Sale rows, revenue and rounded mean line revenue per composer credit.

    A fact row counts once in Total_Tracks_Sold (distinct sales) but once per
    ``dim_tracks`` row of its track in the revenue and the mean.
    """
    n_type = COUNT_WEIGHTED if is_weighted(fact) else "bigint"
    listings = (
        dim_tracks.where(F.col("track_author").isNotNull())
        .groupBy("trackId", "track_author")
        .agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("k"))
    )
    grouped = (
        per_track(fact).join(listings, "trackId", "inner")
        .groupBy(F.col("track_author").alias("Composer"))
        .agg(
            F.sum("n").cast(n_type).alias("Total_Tracks_Sold"),
            F.sum(F.col("revenue") * F.col("k")).cast(MONEY_SUM).alias("Total_Revenue"),
            F.sum(F.col("totals") * F.col("k")).alias("total_count"),
        )
    )
    return grouped.select(
        "Composer", "Total_Tracks_Sold", "Total_Revenue",
        mean_cents_half_away(F.col("Total_Revenue"), F.col("total_count"))
        .alias("Avg_Revenue_Per_Track"),
    ).orderBy(F.desc_nulls_first("Total_Revenue"), F.asc("Composer"))


def genre_yearly_revenue(fact: DataFrame, dim_tracks: DataFrame, bridge: DataFrame,
                         genres: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Unsorted revenue per (genre name, year)."""
    per_track_date = (
        fact.where(F.col("dateId").isNotNull())
        .groupBy(F.col("dim_tracks_trackId").alias("trackId"), "dateId")
        .agg(sum_measure(fact, "Total", money=True).alias("revenue"))
    )
    per_track_year = (
        per_track_date.join(dim_date.select("dateId", "year"), "dateId", "inner")
        .groupBy("trackId", "year").agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_track_year.join(genre_pairs(dim_tracks, bridge, genres), "trackId", "inner")
        .groupBy(F.col("genre_name").alias("Genre"), F.col("year").cast("bigint").alias("Year"))
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("Total_Revenue"))
    )


def genre_yearly_revenue_stats(fact: DataFrame, dim_tracks: DataFrame, bridge: DataFrame,
                               genres: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per genre and year, year ascending then revenue descending."""
    return genre_yearly_revenue(fact, dim_tracks, bridge, genres, dim_date).orderBy(
        F.asc_nulls_last("Year"), F.desc_nulls_first("Total_Revenue"), F.asc("Genre"))


# ------------------------------------------------------------- chart data

def genre_sales_ranking(genre_track: DataFrame) -> DataFrame:
    """Units per genre from the genre-and-track report, most units first."""
    return (
        genre_track.groupBy("Genre")
        .agg(F.sum("Total_Sales").cast("bigint").alias("Total_Sales"))
        .orderBy(F.desc_nulls_first("Total_Sales"), F.asc("Genre"))
    )


def top_composers(composers: DataFrame, k: int = 10) -> DataFrame:
    """The k composer rows with the highest revenue (a top-k report by design)."""
    ranked = composers.orderBy(F.desc_nulls_first("Total_Revenue"), F.asc("Composer")).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return ranked.select(
        F.row_number().over(
            Window.orderBy(F.desc_nulls_first("Total_Revenue"), F.asc("Composer"))
        ).cast("bigint").alias("rank"),
        "Composer", "Total_Tracks_Sold", "Total_Revenue", "Avg_Revenue_Per_Track",
    ).orderBy("rank")


def genre_year_matrix(genre_year: DataFrame, years: Sequence[int] = (2021, 2022, 2023, 2024, 2025)
                      ) -> DataFrame:
    """One row per genre, one revenue column per listed year."""
    years = list(years)
    return (
        genre_year.where(F.col("Year").isin(years))
        .groupBy("Genre")
        .pivot("Year", years)
        .agg(F.first("Total_Revenue"))
        .select("Genre", *[F.col(f"`{y}`").cast(MONEY_SUM).alias(str(y)) for y in years])
    )
