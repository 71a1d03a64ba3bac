"""The revenue forecast: what it may learn from, and whether it beats repeating the last year."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart import queries as Q
from starmart.plans import forecast as FC

SCHEMA = "genreId long, year long, month long, revenue decimal(38,2)"


def _months(spark, value):
    return spark.createDataFrame([(g, y, m, Decimal(value(g, y, m))) for g in (1, 2) for y in range(2021, 2026)
                                  for m in range(1, 13)], SCHEMA)


def test_learns_seasons_and_jumps_from_the_past_alone(spark):
    def value(g, y, m):  # December sells three times as much, and genre 2 tripled in 2023
        return 100 * g * (3 if m == 12 else 1) * (3 if g == 2 and y >= 2023 else 1)

    sales = _months(spark, value)
    got = {(r.genreId, r.month): r.forecast for r in FC.fit(sales, 2025).collect()}
    assert got == {(g, m): pytest.approx(value(g, 2025, m)) for g in (1, 2) for m in range(1, 13)}
    later = _months(spark, lambda g, y, m: value(g, y, m) if y < 2025 else 10**6)
    assert {(r.genreId, r.month): r.forecast for r in FC.fit(later, 2025).collect()} == got


def test_single_past_sale_and_none(spark):
    one = spark.createDataFrame([(7, 2024, 3, None), (8, 2025, 1, Decimal(5))], SCHEMA)
    assert [(r.genreId, r.forecast) for r in FC.fit(one, 2025).collect()] == [(7, 0.0)] * 12
    assert FC.fit(one.limit(0), 2025).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf001", "sf01"])
def test_beats_repeating_the_last_year(spark, scale, request):
    folder = request.getfixturevalue(scale)
    star = Q.Star(spark, folder)
    monthly = FC.monthly_revenue(star.fact("dateId"), star["dim_date"], star["dim_track_genre"]).cache()
    forecast = Q.genre_revenue_forecast(spark, folder)
    errors = FC.total_errors(forecast, monthly, 2025).first()
    assert errors.forecast_error <= errors.repeat_error
    past = monthly.where("year < 2025").select("genreId").distinct().count()
    assert forecast.count() == 12 * past and forecast.where("forecast is null or revenue is null").count() == 0
