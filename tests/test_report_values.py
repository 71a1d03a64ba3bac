"""Sorted reports keep their order, and small stars give values worked out by hand."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from starmart import queries as Q
from starmart.plans import analytics as A
from starmart.plans import reports as R

# (column, descending) per sorted report; nulls come first where descending and last where ascending
ORDERS = {
    "genre_track_sales_stats": [("Total_Revenue", True), ("Genre", False), ("Track", False)],
    "employee_performance_stats": [("Employee_ID", False)],
    "customer_engagement_stats": [("Total_Spending", True), ("Customer_ID", False)],
    "composer_performance_stats": [("Total_Revenue", True), ("Composer", False)],
    "genre_yearly_revenue_stats": [("Year", False), ("Total_Revenue", True), ("Genre", False)],
    "genre_sales_ranking": [("Total_Sales", True), ("Genre", False)],
    "top_composers": [("rank", False)],
}


def _place(row, order):
    out = []
    for column, descending in order:
        value = row[column]
        if isinstance(value, str):
            value = tuple(value.encode())
        if descending:
            out.append((value is not None, -value if value is not None else 0))
        else:
            out.append((value is None, () if value is None and column in ("Genre", "Track", "Composer") else value or 0))
    return out


@pytest.mark.parametrize("job", ORDERS)
def test_reports_are_sorted(spark, sf001, job):
    rows = getattr(Q, job)(spark, sf001).collect()
    places = [_place(r, ORDERS[job]) for r in rows]
    assert len(rows) > 2 and places == sorted(places)


@pytest.fixture(scope="module")
def star(spark):
    """Two tracks (one listed under two album titles), two genres, three customers, two employees."""
    make = spark.createDataFrame
    fact = make([(1, 10, 1, 7, 100, Decimal("1.00")), (2, 10, 2, None, 100, Decimal("2.00")),
                 (1, 11, 1, 7, 200, Decimal("0.99")), (3, 11, 2, 7, 200, None)],
                "Quantity long, dateId long, customerId long, employeeId long, dim_tracks_trackId long, Total decimal(31,2)")
    return {
        "fact": fact,
        "dim_tracks": make([(100, "Song", "Ann", "A"), (100, "Song", "Ann", "B"), (200, "Tune", "Bo", "C")],
                           "trackId long, track_name string, track_author string, playlistName string"),
        "bridge": make([(100, 1), (200, 2)], "dim_track_trackId long, dim_genre_genreId long"),
        "genres": make([(1, "Rock"), (2, "Jazz")], "genreId long, genre_name string"),
        "dim_date": make([(10, 2023), (11, 2024)], "dateId long, year long"),
        "customers": make([(1, "NO"), (2, "FR"), (3, "DE")], "customerId long, customer_nationality string"),
        "employees": make([(5, 40, "CA"), (7, 30, "US")],
                          "employeeId long, employee_age long, employee_nationality string"),
    }


def _values(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_five_reports_by_hand(star):
    fact, tracks, bridge, genres = star["fact"], star["dim_tracks"], star["bridge"], star["genres"]
    # the song is listed twice, so its 3 units and 3.00 count twice
    assert _values(R.genre_track_sales_stats(fact, tracks, bridge, genres)) == [
        ("Rock", "Song", 6, 6.0), ("Jazz", "Tune", 4, 0.99)]
    assert _values(R.employee_performance_stats(fact, star["employees"])) == [
        (1, 40, "CA", 0, None), (2, 30, "US", 3, 1.99)]
    assert _values(R.customer_engagement_stats(fact, star["customers"])) == [(2, "FR", 2, 2.0), (1, "NO", 2, 1.99)]
    assert _values(R.composer_performance_stats(fact, tracks)) == [("Ann", 2, 6.0, 1.5), ("Bo", 2, 0.99, 0.99)]
    assert _values(R.genre_yearly_revenue_stats(fact, tracks, bridge, genres, star["dim_date"])) == [
        ("Rock", 2023, 6.0), ("Jazz", 2024, 0.99)]


def test_any_attributes_add_up_to_the_total(spark, odd):
    star = Q.Star(spark, odd)
    total = _values(A.sales_by_dimensions(star.fact(), star.dims, ["customer_nationality"]).groupBy().sum(
        "units", "sales_rows"))
    for by in (["genre_name"], ["track_name", "album_title"], ["track_author", "year"], ["artist_name", "second"]):
        assert _values(Q.sales_by_dimensions(spark, odd, by).groupBy().sum("units", "sales_rows")) == total


def test_suggestions_equal_a_plain_count(spark):
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [1, 4], 4: [2, 3], 5: [1], 6: [2, 1], 7: []}
    buyers = {1: 10, 2: 10, 3: 11, 4: 12, 5: 13, 6: 14, 7: 15}
    lines = spark.createDataFrame([(i, t) for i, ts in baskets.items() for t in ts * 2], "InvoiceId long, TrackId long")
    invoices = spark.createDataFrame(list(buyers.items()), "InvoiceId long, CustomerId long")
    holds = {t: {i for i, ts in baskets.items() if t in ts} for t in range(1, 5)}
    owned = defaultdict(set)
    for i, ts in baskets.items():
        owned[buyers[i]] |= set(ts)
    expected = {}
    for customer, own in owned.items():
        for t in set(holds) - own:
            lifts = [len(holds[t] & holds[o]) * 6 / (len(holds[t]) * len(holds[o]))
                     for o in own if len(holds[t] & holds[o]) >= 2]
            if lifts:
                expected[customer, t] = (round(sum(lifts), 6), len(lifts))
    rows = A.track_suggestions(lines, invoices).collect()
    assert {(r.customerId, r.trackId): (r.score, r.because_of) for r in rows} == expected
    assert sorted(r["rank"] for r in rows if r.customerId == 13) == [1]
