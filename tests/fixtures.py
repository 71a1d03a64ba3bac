"""Small hand-made source tables for unit tests.

All rows here are made up for the tests: invented ids, names and amounts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.sources.schemas import SOURCES, struct_type
from starmart.sources.staging import FrameSources


def frame(spark, source, rows):
    return spark.createDataFrame(rows, struct_type(source))


def empty_sources(spark):
    return {name: frame(spark, name, []) for name in SOURCES}


def ts(s):
    return dt.datetime.fromisoformat(s)


def fanout_sources(spark) -> FrameSources:
    """Three invoices with one line each: two on one date, all at the same time
    of day, no billing address matching an employee's house number."""
    t = empty_sources(spark)
    t["employee"] = frame(spark, "employee", [
        (3, "Doe", "Jan", "Rep", 1, ts("1970-05-01 00:00:00"), None, "7 Elm Road", "Town", None,
         "Land", "01234", None, None, None),
    ])
    t["store_customer"] = frame(spark, "store_customer", [
        (10, "Ann", "Lee", None, "1 Oak St", "City", None, "Land", None, None, None, None, 3),
    ])
    t["track"] = frame(spark, "track", [
        (100, "Song", 5, 1, 1, "Composer A", 1000, 10, Decimal("1.00")),
    ])
    t["genre"] = frame(spark, "genre", [(1, "Rock")])
    t["album"] = frame(spark, "album", [(5, "Album", 9)])
    t["invoice"] = frame(spark, "invoice", [
        (1, 10, ts("2021-01-01 00:00:00"), "1 Oak St", None, None, "Land", None, Decimal("1.00")),
        (2, 10, ts("2021-01-01 00:00:00"), "1 Oak St", None, None, "Land", None, Decimal("2.00")),
        (3, 10, ts("2021-01-02 00:00:00"), "1 Oak St", None, None, "Land", None, Decimal("0.50")),
    ])
    t["invoice_line"] = frame(spark, "invoice_line", [
        (11, 1, 100, Decimal("1.00"), 1),
        (21, 2, 100, Decimal("1.00"), 2),
        (31, 3, 100, Decimal("0.50"), 1),
    ])
    return FrameSources(spark, t)
