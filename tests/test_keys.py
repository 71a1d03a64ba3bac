"""Surrogate keys: gap-free 1..N in the requested order, under any partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import range_bounds, with_row_key, with_small_row_key


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in (row.a, row.b))


@pytest.mark.parametrize("parts", [1, 3, 16, 400, 5000])
def test_keys_are_gap_free_and_ordered(spark, parts):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 1009).alias("a"), (F.col("id") % 5).alias("b"))
    # odd rows: nulls in either column and exact duplicates
    df = df.unionByName(spark.createDataFrame(
        [(None, 1), (None, None), (3, None), (3, None)], "a bigint, b bigint"))
    out = with_row_key(df, "k", ["a", "b"],
                       ranges=parts).collect()
    out.sort(key=lambda r: r.k)
    assert [r.k for r in out] == list(range(1, len(out) + 1))
    assert all(_sort_key(out[i]) <= _sort_key(out[i + 1]) for i in range(len(out) - 1))


def test_keys_start_after_offset(spark):
    df = spark.createDataFrame([(5,), (1,), (3,)], "a bigint")
    out = with_row_key(df, "k", ["a"], start=11).orderBy("k").collect()
    assert [(r.a, r.k) for r in out] == [(1, 11), (3, 12), (5, 13)]
    small = with_small_row_key(df, "k", ["a"], start=11).orderBy("k").collect()
    assert [(r.a, r.k) for r in small] == [(1, 11), (3, 12), (5, 13)]


def test_empty_input_gives_no_keys(spark):
    df = spark.createDataFrame([], "a bigint")
    assert with_row_key(df, "k", ["a"]).count() == 0


def test_a_heavy_key_is_one_row_of_the_sample(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("a"))
    bounds = range_bounds(rows, ["a"], 50)
    assert 25 < len(bounds) < 50 and len(set(bounds)) == len(bounds)


def test_bounds_may_come_from_similar_rows(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("a"), F.lit("x").alias("b"))
    similar = spark.range(500, 3000).select(F.col("id").alias("a"), F.lit("y").alias("b"))
    out = with_row_key(rows, "k", ["a", "b"], ranges=7, similar_rows=similar).collect()
    assert all(r.k == r.a + 1 for r in out)
