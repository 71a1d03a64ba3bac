"""The star build: a stopped and resumed run leaves the same star as an
uninterrupted one, and the published views read the saved star."""

from __future__ import annotations

import pytest

from starmart import queries as Q
from starmart.plans import pipeline as P
from starmart.session import fresh_dir


def _table_rows(build, name):
    return sorted(map(tuple, build.table(name).collect()), key=str)


@pytest.mark.parametrize("stop_after", ["dim_tracks", "fact_sales"])
def test_resumed_run_equals_uninterrupted_run(spark, odd, stop_after):
    whole = P.StarBuild(spark, odd, fresh_dir(spark, "star-a"), as_of=Q.RUN_DATE,
                        star_namespace="t_whole", reporting_namespace="t_whole_views")
    whole_counts = whole.run().counts
    snapshot = {t: _table_rows(whole, t) for t in P.STAR_TABLES}

    first = P.StarBuild(spark, odd, fresh_dir(spark, "star-b"), as_of=Q.RUN_DATE,
                        star_namespace="t_resumed", reporting_namespace="t_resumed_views")
    with pytest.raises(P.StopRequested):
        first.run(stop_after=stop_after)
    resumed = P.StarBuild(spark, odd, first.root, run_id=first.run_id, as_of=Q.RUN_DATE,
                          star_namespace="t_resumed", reporting_namespace="t_resumed_views")
    assert resumed.run().counts == whole_counts
    for t in P.STAR_TABLES:
        assert _table_rows(resumed, t) == snapshot[t], t


def test_views_equal_reports(spark, odd):
    build = P.StarBuild(spark, odd, fresh_dir(spark, "star-v"), as_of=Q.RUN_DATE,
                        star_namespace="t_views_star", reporting_namespace="t_views")
    build.run()
    for report in P.REPORT_NAMES:
        view = sorted(map(tuple, build.view(report).collect()), key=str)
        direct = sorted(map(tuple, getattr(Q, report)(spark, odd).collect()), key=str)
        assert view == direct, report
    # sorted output: the view keeps its ORDER BY
    revenue = [r.Total_Spending for r in build.view("customer_engagement_stats").collect()]
    non_null = [r for r in revenue if r is not None]
    assert revenue[:len(revenue) - len(non_null)] == [None] * (len(revenue) - len(non_null))
    assert non_null == sorted(non_null, reverse=True)
