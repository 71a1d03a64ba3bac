"""The five sales reports, stored and brought up to date from each new batch of sales.

What the reports need of past sales is kept as sums: per track and year, per
employee and per customer. A batch is summed alike and added to them, so its
cost follows the batch and the catalogue, not the history of sales. The batch
is stored once before it is summed in these three ways. The rows
that a batch added to a report or changed in it are stored for dashboards.
Sums, reports and the list of finished batches switch together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM
from starmart.plans import reports as R
from starmart.plans.report_views import REPORT_NAMES
from starmart.plans.star_store import StarStore
from starmart.session import written

SUMS = {"sums_by_track": ("dim_tracks_trackId", "dateId"), "sums_by_employee": ("employeeId",),
        "sums_by_customer": ("customerId",)}
KEYS = {
    "genre_track_sales_stats": ("Genre", "Track"), "employee_performance_stats": ("Employee_ID",),
    "customer_engagement_stats": ("Customer_ID",), "composer_performance_stats": ("Composer",),
    "genre_yearly_revenue_stats": ("Genre", "Year"),
}
FINISHED = "finished_batches"


def changed_rows(now: DataFrame, before: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """The rows of ``now`` whose key ``before`` lacks (change ``added``) or has with other values (``changed``)."""
    if before is None:
        return now.withColumn("change", F.lit("added"))
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & F.col(f"now.{key}").eqNullSafe(F.col(f"before.{key}"))
    values = [c for c in now.columns if c not in keys]
    new, old = (F.struct(*(F.col(f"{side}.{c}") for c in values)) for side in ("now", "before"))
    change = F.when(F.col("before.known").isNull(), "added").when(~new.eqNullSafe(old), "changed")
    return (now.alias("now").join(before.withColumn("known", F.lit(True)).alias("before"), same_key, "left")
            .select("now.*", change.alias("change")).where("change is not null"))


class StoredReports:
    """The reports in ``store`` over the complete dimensions ``dims``."""

    def __init__(self, store: StarStore, dims: Mapping[str, DataFrame]):
        self.store, self.dims = store, dims

    def _by_year(self, sales: DataFrame) -> DataFrame:
        """``sales`` with every date replaced by the first known one of its year, which is all the reports tell apart."""
        first = F.min("dateId").over(Window.partitionBy("year"))  # a few hundred dates each
        dates = self.dims["dim_date"].select("dateId", first.alias("first"))
        return sales.join(F.broadcast(dates), "dateId", "left").drop("dateId").withColumnRenamed("first", "dateId")

    def _report(self, name: str, sums: Mapping[str, DataFrame]) -> DataFrame:
        by_track, d = sums["sums_by_track"], self.dims
        match name:
            case "genre_track_sales_stats":
                return R.genre_track_sales_stats(by_track, d["dim_tracks"], d["dim_track_genre"], d["dim_genres"])
            case "employee_performance_stats":
                return R.employee_performance_stats(sums["sums_by_employee"], d["dim_employees"])
            case "customer_engagement_stats":
                return R.customer_engagement_stats(sums["sums_by_customer"], d["dim_customers"])
            case "composer_performance_stats":
                return R.composer_performance_stats(by_track, d["dim_tracks"])
        return R.genre_yearly_revenue_stats(by_track, d["dim_tracks"], d["dim_track_genre"], d["dim_genres"], d["dim_date"])

    def add(self, batch: int, sales: DataFrame) -> DataFrame:
        """Add a batch of fact rows and report on it; a finished batch changes nothing and gives no rows.

        One row per report: batch, report_name, report_rows, added, changed, revenue.
        """
        parts, part = self.store.parts(), f"batch-{batch}"
        if part in parts.get(FINISHED, []):
            return self.summary(batch).limit(0)
        now, sums = dict(parts), {}
        unread = ("InvoiceId", "InvoiceLineId", "UnitPrice")
        sales = written(self.store.spark, self._by_year(sales).drop(*unread), "batch-sales")
        for table, keys in SUMS.items():
            total = R.summed(sales, *keys)
            if parts:
                total = R.summed(self.store.read(table, parts[table]).unionByName(total), *keys)
            sums[table], now[table] = self.store.write(table, part, total), [part]
        for name in REPORT_NAMES:
            report = self.store.write(name, part, self._report(name, sums))
            before = self.store.read(name, parts[name]) if parts else None
            self.store.write(f"{name}_changes", part, changed_rows(report, before, KEYS[name]))
            now |= {name: [part], f"{name}_changes": [*parts.get(f"{name}_changes", []), part]}
        self.store.publish(now | {FINISHED: [*parts.get(FINISHED, []), part]})
        return self.summary(batch)

    def summary(self, batch: int) -> DataFrame:
        """What a finished batch did to each report."""
        out = None
        for name in REPORT_NAMES:
            report, changes = (self.store.read(t, [f"batch-{batch}"]) for t in (name, f"{name}_changes"))
            money = "Total_Spending" if "Total_Spending" in report.columns else "Total_Revenue"
            none = F.lit(None).cast("string").alias("change")
            rows = report.select(none, F.col(money).alias("revenue")).unionByName(
                changes.select("change", F.lit(None).cast(MONEY_SUM).alias("revenue")))
            row = rows.agg(F.count_if(F.col("change").isNull()).alias("report_rows"),
                           F.count_if(F.col("change") == "added").alias("added"),
                           F.count_if(F.col("change") == "changed").alias("changed"),
                           F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            row = row.select(F.lit(batch).cast("bigint").alias("batch"), F.lit(name).alias("report_name"), "*")
            out = row if out is None else out.unionByName(row)
        return out
