"""What stays true when a job is stopped, repeated, misconfigured or fed a broken load."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart.operators.keys import range_bounds
from starmart.plans import pipeline as P
from starmart.plans import refresh as RF
from starmart.session import fresh_dir, is_local
from starmart.sources import staging as S


def test_a_stopped_build_leaves_the_old_star_and_ages_follow_the_run_date(spark, odd, sf001):
    names = {"star_namespace": "t_switch", "reporting_namespace": "t_switch_views"}
    first = P.StarBuild(spark, odd, fresh_dir(spark, "star"), as_of="2020-12-31", **names)
    first.run()
    before = {r: first.view(r).collect() for r in P.REPORT_NAMES}
    second = P.StarBuild(spark, sf001, first.root, as_of="2030-12-31", **names)
    with pytest.raises(P.StopRequested):
        second.run(stop_after="dim_tracks")
    assert {r: first.view(r).collect() for r in P.REPORT_NAMES} == before
    second.run()
    assert {r: second.view(r).collect() for r in P.REPORT_NAMES} != before
    ages = {r.employeeId: r.employee_age for r in second.table("dim_employees").collect()}
    born = S.SourceSet(spark, raw_dir=sf001)["employee"].select("EmployeeId", F.year("BirthDate").alias("y")).collect()
    assert ages == {r.EmployeeId: 2030 - r.y if r.y else None for r in born}


def test_repeating_any_batch_changes_nothing(spark, sf001):
    star = Q.Star(spark, sf001)
    rows = star.fact_rows
    path = fresh_dir(spark, "fact-batches")
    batches = {f"00{i}": rows.where(F.pmod("InvoiceId", F.lit(3)) == i) for i in range(3)}
    for name, batch in batches.items():
        RF.append_fact_batch(spark, path, batch, name)

    def stored():
        return sorted(map(tuple, RF.stored_fact(spark, path).collect()), key=str)

    before = stored()
    assert sorted(r[0] for r in before) == list(range(1, rows.count() + 1))
    for name in ("000", "002", "001"):
        RF.append_fact_batch(spark, path, batches[name], name)
    assert stored() == before


def test_a_batch_cut_short_stays_invisible_and_is_written_anew(spark, sf001):
    rows = Q.Star(spark, sf001).fact_rows
    first, second = (rows.where(F.col("InvoiceId") % 2 == i) for i in range(2))
    path = fresh_dir(spark, "fact-cut-short")
    before = RF.append_fact_batch(spark, path, first, "001").count()
    # what a run that was stopped before its record leaves behind
    (RF.stored_fact(spark, path).limit(9).withColumn("batch", F.lit("002"))
     .write.mode("append").partitionBy("batch").parquet(path))
    assert RF.stored_fact(spark, path).count() == before
    out = RF.append_fact_batch(spark, path, second, "002")
    assert sorted(r[0] for r in out.select("salesId").collect()) == list(range(1, rows.count() + 1))


def test_only_one_process_may_use_a_local_work_folder():
    assert all(map(is_local, ("local", "local[4]", "local[*]")))
    assert not any(map(is_local, ("local-cluster[2,1,1024]", "yarn", "spark://host:7077", "k8s://x")))


def test_heavy_leading_key_is_spread_over_ranges(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("a"), "id")
    assert len(range_bounds(rows, ["a", "id"], 8)) == 7
