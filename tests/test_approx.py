"""Approximate tiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart import queries as Q


def test_distinct_customer_estimates_within_five_percent(spark, sf01):
    star = Q.Star(spark, sf01)
    exact = dict(
        star.fact_rows.join(star["dim_track_genre"],
                            F.col("dim_tracks_trackId") == F.col("dim_track_trackId"))
        .join(star["dim_genres"], F.col("dim_genre_genreId") == F.col("genreId"))
        .groupBy("genre_name").agg(F.countDistinct("customerId")).collect())
    est = dict(Q.approx_customers_per_genre(spark, sf01).collect())
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n

    daily_exact = dict(star.fact_rows.join(star["dim_date"], "dateId").groupBy("date")
                       .agg(F.countDistinct("customerId")).collect())
    daily = dict(Q.approx_daily_distinct_customers(spark, sf01).collect())
    assert set(daily) == set(daily_exact)
    assert all(abs(daily[d] - n) <= 0.05 * n for d, n in daily_exact.items())


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    star = Q.Star(spark, sf01)
    totals = {}
    for g, t in (star.fact_rows.where(F.col("Total").isNotNull())
                 .join(star["dim_track_genre"], F.col("dim_tracks_trackId") == F.col("dim_track_trackId"))
                 .join(star["dim_genres"], F.col("dim_genre_genreId") == F.col("genreId"))
                 .select("genre_name", "Total").collect()):
        totals.setdefault(g, []).append(float(t))
    for row in Q.approx_line_total_quantiles(spark, sf01).collect():
        values = sorted(totals[row.genre_name])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50_total), (0.9, row.p90_total)):
            target = math.ceil(q * n)
            slack = 0.01 * n
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and any(abs(p - target) <= slack for p in positions) or \
                (min(positions) <= target + slack and max(positions) >= target - slack)
