"""Hourly sales from two streams: invoices and their lines, in any order and however late.

Rows that wait for their counterpart are kept in a store on shared storage
instead of the streams' state, so memory follows the size of a batch, not the
length of the history. Each batch adds its invoices to the store, meets new
lines with all invoices and waiting lines with the new ones, and adds what
it counted to the published hours. All of that switches at once with the number of
the batch: one that is run again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM, line_total
from starmart.plans.star_store import StarStore
from starmart.sources.staging import is_over_long, null_marker_to_null
from starmart.streaming.lines import run_streams

HOURS, INVOICES, WAITING, LAST = "live_sales", "live_invoices", "waiting_lines", "last_batch"


def full_hour(at: Column) -> Column:
    """A timestamp without zone cut to its hour, whatever the session's time zone."""
    return at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.extract(F.lit("SECOND"), at))


def arrivals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Both raw streams, staged, as one."""
    invoices = null_marker_to_null(invoices, "invoice").where(~is_over_long("invoice")).select(
        F.lit(True).alias("is_invoice"), "InvoiceId", "CustomerId", full_hour(F.col("InvoiceDate")).alias("hour"))
    lines = lines.select(F.lit(False).alias("is_invoice"), "InvoiceId", "TrackId", "Quantity",
                         line_total(F.col("Quantity"), F.col("UnitPrice")).alias("Total"))
    return invoices.unionByName(lines, allowMissingColumns=True)


class LiveSales:
    """The hours in ``store``; customers and tracks are the complete staged tables."""

    def __init__(self, store: StarStore, customers: DataFrame, tracks: DataFrame):
        self.store, self.customers, self.tracks = store, customers.select("CustomerId"), tracks.select("TrackId")

    def take(self, batch: DataFrame, number: int) -> None:
        """Count one batch of ``arrivals``."""
        parts, part = self.store.parts(), f"batch-{number:012d}"
        if parts and parts[LAST][0] >= part:
            return
        rows = self.store.write("arrivals", part, batch)  # read several times below
        known = self.customers.withColumn("known", F.lit(True))
        # an invoice that counts nowhere is kept too, or its lines would wait for ever
        invoices = self.store.write(INVOICES, part, rows.where("is_invoice").join(known, "CustomerId", "left").select(
            "InvoiceId", F.when(F.col("known"), F.col("hour")).alias("hour")))
        lines = rows.where("not is_invoice").join(self.tracks, "TrackId", "left_semi").select("InvoiceId", "Quantity", "Total")
        all_invoices = self.store.read(INVOICES, [*parts.get(INVOICES, []), part])

        def met(some: DataFrame, by: DataFrame) -> DataFrame:
            return some.join(by.withColumn("met", F.lit(True)), "InvoiceId", "left")

        found = met(lines, all_invoices)
        if parts:
            found = found.unionByName(met(self.store.read(WAITING, parts[WAITING]), invoices))
        found = self.store.write("met_lines", part, found)
        self.store.write(WAITING, part, found.where("met is null").select("InvoiceId", "Quantity", "Total"))
        hours = found.where("hour is not null").groupBy("hour").agg(
            F.count("*").alias("sales_rows"), F.sum("Quantity").alias("units"), F.sum("Total").cast(MONEY_SUM).alias("revenue"))
        if parts:
            hours = hours.unionByName(self.store.read(HOURS, parts[HOURS])).groupBy("hour").agg(
                F.sum("sales_rows").alias("sales_rows"), F.sum("units").alias("units"),
                F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        self.store.write(HOURS, part, hours)
        self.store.publish({HOURS: [part], INVOICES: [*parts.get(INVOICES, []), part], WAITING: [part], LAST: [part]})

    def run(self, invoices: DataFrame, lines: DataFrame, checkpoint: str, available_now: bool = True) -> None:
        """Count both raw streams as they arrive; a stopped run goes on from ``checkpoint``."""
        run_streams(arrivals(invoices, lines).writeStream.foreachBatch(self.take)
                    .option("checkpointLocation", checkpoint), available_now=available_now)

    def read(self) -> DataFrame:
        """The hours as known after the last finished batch."""
        return self.store.read(HOURS)
