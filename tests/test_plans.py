"""Physical plans: pushed-down scans, no Python in the hot path, no cartesian
products, and no one-partition window over the fact."""

from __future__ import annotations

from starmart import queries as Q
from starmart.plans import forecast as FC
from starmart.plans import royalties as RY


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in ("genre_yearly_revenue_stats", "composer_performance_stats", "monthly_revenue",
                "revenue_by_artist", "customer_rep_workload"):
        plan = _plan(getattr(Q, job)(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job


def test_reports_sum_lines_before_they_look_at_tracks(spark, sf001):
    plan = _plan(Q.revenue_by_media_type(spark, sf001))
    # lines are shuffled by invoice only; their sums per track are what meets the tracks
    assert "LeftSemi" not in plan
    # no address, date or time is looked up, so neither is built
    assert "BillingAddress AS" not in plan and "street" not in plan and "dateId" not in plan


def test_bounded_dimensions_are_broadcast(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Q.hourly_sales_profile(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [hour" in plan and "SortMergeJoin [hour" not in plan


def test_fact_numbering_stores_no_copy(spark, sf001):
    plan = _plan(Q._fact(Q.Star(spark, sf001)))
    assert "Scan ExistingRDD" not in plan
    assert "__key_range" in plan and "BroadcastHashJoin" in plan


def test_fact_key_ranges_are_looked_up_per_invoice(spark, sf001):
    fact = Q._fact(Q.Star(spark, sf001))
    lookups = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines()
               if "lambdafunction" in line and "InvoiceId" in line]
    # the lines, several per invoice, carry the range that was found for their invoice
    assert lookups and not any("InvoiceLineId" in line for line in lookups)


def test_cube_shuffles_no_row_once_per_subset(spark, sf001):
    plan = _plan(Q.sales_cube(spark, sf001, by=("track_name", "customer_nationality", "year")))
    # rows are repeated for their subsets after the shuffle, and those are summed where they are
    assert "Expand" not in plan
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 3


def test_sales_are_summed_by_month_and_quarter_at_once(spark, sf001):
    star = Q.Star(spark, sf001)
    months = _plan(FC.monthly_revenue(star.fact("dateId"), star["dim_date"], star["dim_track_genre"]))
    statements = _plan(RY.composer_royalties(star.fact("dateId"), star.src["track"], star["dim_date"]))
    for plan in (months, statements):  # sums per day would be nearly as many rows as the lines
        assert "HashAggregate" in plan and "keys=[dateId" not in plan
    assert "REPARTITION_BY_COL" in statements
