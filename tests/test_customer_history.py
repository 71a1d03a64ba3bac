"""Stored histories: support reps from dated extracts, buyers per day."""

from __future__ import annotations

import datetime as dt
from starmart.plans.rep_history import RepHistory
from starmart.session import fresh_dir


def test_versions_open_and_close_with_the_extracts(spark):
    history = RepHistory(spark, fresh_dir(spark, "reps"))
    days = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
    extracts = [{1: 5, 2: None, 3: 7}, {1: 5, 2: None}, {1: 6, 2: 8, 3: 7}, {1: 5, 2: 8, 3: 7}]
    for repeat in (1, 2):
        for day, reps in zip(days, extracts):
            for _ in range(repeat):
                history.load(spark.createDataFrame(list(reps.items()), "CustomerId long, SupportRepId long"), day)
        a, b, c, d = days
        assert sorted(map(tuple, history.read().collect()), key=str) == sorted(
            [(1, a, c, 5), (1, c, d, 6), (1, d, None, 5), (2, a, c, None), (2, c, None, 8), (3, a, b, 7), (3, c, None, 7)],
            key=str)
