"""Staging rules and the CSV round trip on odd values."""

from __future__ import annotations

import datetime as dt

from fixtures import frame
from starmart.sources.staging import FrameSources


def test_null_marker_and_length_rules(spark):
    # made-up genre names: exact marker, marker with a space, a long name, an exact-length name
    rows = [(1, "NULL"), (2, "NULL "), (3, "x" * 121), (4, "y" * 120), (5, "null")]
    src = FrameSources(spark, {"genre": frame(spark, "genre", rows)})
    got = sorted(map(tuple, src["genre"].collect()))
    assert got == [(1, None), (2, "NULL "), (4, "y" * 120), (5, "null")]
