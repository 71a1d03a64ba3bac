"""Which support rep looked after each customer when, kept from dated extracts.

A version of a customer says who their rep was from ``valid_from`` until before
``valid_to``. Each extract is loaded onto the stored history: versions that it
ends are written to a part of their own and never touched again, open ones are
written anew. Readers see the history before or after an extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM
from starmart.plans.star_store import StarStore

TABLE = "support_rep_history"
COLUMNS = "CustomerId bigint, valid_from date, valid_to date, SupportRepId bigint"


class RepHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, StarStore(spark, root)

    def _parts(self) -> list[str]:
        return self.store.parts().get(TABLE, [])

    def read(self) -> DataFrame:
        parts = self._parts()
        return self.store.read(TABLE, parts) if parts else self.spark.createDataFrame([], COLUMNS)

    def load(self, customers: DataFrame, date: dt.date) -> None:
        """Load the extract of ``date`` (CustomerId once each, SupportRepId); one that is not newer changes nothing."""
        parts = self._parts()
        if parts and parts[-1] >= f"open-{date}":
            return
        day = F.lit(date).cast("date")
        open_versions = (self.store.read(TABLE, parts[-1:]) if parts else self.read()).alias("o")
        both = open_versions.join(customers.select("CustomerId", "SupportRepId").alias("c"),
                                  F.col("o.CustomerId") == F.col("c.CustomerId"), "full")
        stays = (F.col("o.CustomerId").isNotNull() & F.col("c.CustomerId").isNotNull()
                 & F.col("o.SupportRepId").eqNullSafe(F.col("c.SupportRepId")))
        ended = both.where(~stays & F.col("o.CustomerId").isNotNull()).select("o.*").withColumn("valid_to", day)
        now = both.where(F.col("c.CustomerId").isNotNull()).select(
            "c.CustomerId", F.when(stays, F.col("o.valid_from")).otherwise(day).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"), "c.SupportRepId")
        self.store.write(TABLE, f"ended-{date}", ended)
        self.store.write(TABLE, f"open-{date}", now)
        self.store.publish({TABLE: [*parts[:-1], f"ended-{date}", f"open-{date}"]})


def _daily_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sale rows and revenue per customer and date: all a version needs, however much a customer buys."""
    days = fact.where("dateId is not null").groupBy("customerId", "dateId").agg(
        F.count("*").alias("n"), F.sum("Total").alias("revenue"))
    return days.join(dim_date.select("dateId", "date"), "dateId").withColumnRenamed("customerId", "buyer")


def _covers() -> Column:
    return ((F.col("CustomerId") == F.col("buyer")) & (F.col("date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to"))))


def credited_sales(history: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The history with the sale rows and revenue that fall into each version."""
    return (history.join(_daily_sales(fact, dim_date), _covers(), "left").groupBy(*history.columns)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("sales_rows"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def sales_without_rep(history: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customers, sale rows and revenue per date that no version covers."""
    return (_daily_sales(fact, dim_date).join(history, _covers(), "left_anti").groupBy("date")
            .agg(F.count("*").alias("customers"), F.sum("n").alias("sales_rows"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
