"""The literal grain's fan-out, worked by hand on three invoices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import fanout_sources
from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import reports as R


def test_conformed_and_literal_totals(spark):
    src = fanout_sources(spark)
    dims = D.build_dimensions(src, "2024-12-31")
    conformed = FX.fact_rows(src, dims)
    assert conformed.count() == 3
    row = conformed.agg(F.sum("Quantity"), F.sum("Total")).first()
    assert (row[0], row[1]) == (4, Decimal("3.50"))

    inv = src["invoice"]
    literal = FX.expand_literal_fact(src, D.dim_date_literal(inv), D.dim_time_literal(inv),
                                     dims["dim_addresses"])
    lit = literal.agg(F.count("*"), F.sum("Quantity"), F.sum("Total"), F.min("salesId"),
                      F.max("salesId")).first()
    assert tuple(lit) == (15, 21, Decimal("19.50"), 1, 15)

    weighted = FX.weighted_fact_rows(src, dims)
    w = weighted.agg(F.sum("w"), F.sum(F.col("w") * F.col("Quantity")),
                     F.sum(F.col("w") * F.col("Total"))).first()
    assert (int(w[0]), int(w[1]), w[2]) == (15, 21, Decimal("19.50"))


def test_weighted_reports_match_expanded_fact(spark):
    src = fanout_sources(spark)
    dims = D.build_dimensions(src, "2024-12-31")
    inv = src["invoice"]
    literal = FX.expand_literal_fact(src, D.dim_date_literal(inv), D.dim_time_literal(inv),
                                     dims["dim_addresses"])
    weighted = FX.weighted_fact_rows(src, dims)
    a = R.customer_engagement_stats(weighted, dims["dim_customers"]).collect()
    b = R.customer_engagement_stats(literal, dims["dim_customers"]).collect()
    assert [(r[0], int(r[2]), r[3]) for r in a] == [(r[0], int(r[2]), r[3]) for r in b]
    assert int(a[0].Total_Purchases) == 15
