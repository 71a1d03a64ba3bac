"""A batch of sales is costly to derive from invoices and lines, so it is derived once."""

from __future__ import annotations

from starmart import queries as Q
from starmart.plans import refresh as RF
from starmart.session import fresh_dir


def counted(rows):
    """The same rows, and a counter of how many of them were derived."""
    derived = rows.sparkSession.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            derived.add(part.num_rows)
            yield part

    return rows.mapInArrow(count, rows.schema), derived


def test_an_append_derives_a_batch_once(spark, sf001):
    sales, derived = counted(Q.Star(spark, sf001).fact_rows)
    stored = RF.append_fact_batch(spark, fresh_dir(spark, "fact"), sales, "first")
    assert derived.value == stored.count() > 0
