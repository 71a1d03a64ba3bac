"""How customers buy over time: who is about to leave, and where their taste leads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _purchase_dates(fact: DataFrame, dim_date: DataFrame, *columns: str) -> DataFrame:
    """Dated fact rows with their calendar date."""
    return fact.where(F.col("dateId").isNotNull()).select("dateId", "customerId", *columns).distinct().join(
        dim_date.select("dateId", "date"), "dateId").drop("dateId")


def customer_churn_risk(fact: DataFrame, dim_date: DataFrame, as_of: str, factor: float = 3) -> DataFrame:
    """Each returning customer's time since the last purchase against their own usual gap between purchases.

    The usual gap is the median number of days between successive purchase days
    up to ``as_of``. A customer is at risk once ``factor`` such gaps have passed.
    Whoever has bought on one day only has no usual gap and is left out.
    """
    days = _purchase_dates(fact, dim_date).where(F.col("date") <= F.lit(as_of).cast("date"))
    earlier = F.lag("date").over(Window.partitionBy("customerId").orderBy("date"))  # at most one row per calendar day
    since = F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")).cast("bigint")
    return (
        days.withColumn("gap", F.datediff("date", earlier))
        .groupBy("customerId")
        .agg(F.count("*").alias("purchase_days"), F.max("date").alias("last_purchase"),
             F.median("gap").alias("usual_gap"))
        .where("purchase_days > 1")
        .select("customerId", "purchase_days", "last_purchase", since.alias("days_since"), "usual_gap",
                (since / F.col("usual_gap")).alias("risk"), (since > factor * F.col("usual_gap")).alias("at_risk"))
    )


def genre_paths(fact: DataFrame, dim_date: DataFrame, bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Which genres customers discover next after a genre, how many do, and after how many days.

    A genre is discovered on a customer's first purchase of it. Genres discovered
    on one day each lead to every genre of the customer's next day of discovery.
    """
    track_genres = bridge.join(genres.select(F.col("genreId").alias("dim_genre_genreId")), "dim_genre_genreId", "left_semi")
    found = (
        _purchase_dates(fact, dim_date, F.col("dim_tracks_trackId").alias("dim_track_trackId"))
        .join(track_genres, "dim_track_trackId")
        .groupBy("customerId", F.col("dim_genre_genreId").alias("genreId")).agg(F.min("date").alias("date"))
    )
    onwards = Window.partitionBy("customerId").orderBy("date")
    steps = (  # a customer has no more steps than there are genres
        found.groupBy("customerId", "date").agg(F.collect_list("genreId").alias("from_ids"))
        .select("from_ids", F.lead("from_ids").over(onwards).alias("to_ids"),
                F.datediff(F.lead("date").over(onwards), "date").alias("days"))
    )
    moves = (
        steps.select(F.explode("from_ids").alias("from_id"), "to_ids", "days")
        .select("from_id", F.explode("to_ids").alias("to_id"), "days")
        .groupBy("from_id", "to_id").agg(F.count("*").alias("customers"), F.avg("days").alias("avg_days"))
    )
    fans = found.groupBy(F.col("genreId").alias("from_id")).agg(F.count("*").alias("fans"))

    def named(side: str) -> DataFrame:
        return genres.select(F.col("genreId").alias(f"{side}_id"), F.col("genre_name").alias(f"{side}_genre"))

    return moves.join(fans, "from_id").join(named("from"), "from_id").join(named("to"), "to_id").select(
        "from_id", "to_id", "from_genre", "to_genre", "customers", (F.col("customers") / F.col("fans")).alias("share"),
        "avg_days")
