"""Column helpers: exact rounding, date parts, first token."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starmart.functions.columns import century, decade, first_token, mean_cents_half_away


def test_mean_rounds_once_half_away_from_zero(spark):
    cases = [(Decimal("100.00"), 20001), (Decimal("0.05"), 2), (Decimal("-0.05"), 2),
             (Decimal("0.15"), 2), (Decimal("7.00"), 3), (Decimal("-7.00"), 3), (Decimal("1.00"), 0)]
    df = spark.createDataFrame(cases, "t decimal(38,2), n bigint")
    got = [r[0] for r in df.select(mean_cents_half_away(F.col("t"), F.col("n"))).collect()]
    want = []
    for t, n in cases:
        want.append(None if n == 0 else
                    (abs(t) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * (1 if t >= 0 else -1))
    assert got == want


def test_century_decade_and_street(spark):
    df = spark.createDataFrame([(dt.date(2000, 5, 1), "12B Main St"), (dt.date(2021, 1, 1), "Unit"),
                                (dt.date(2001, 1, 1), " lead")], "d date, a string")
    rows = df.select(century(F.year("d")), decade(F.year("d")), first_token(F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [(20, 200, "12B"), (21, 202, "Unit"), (21, 200, "")]
