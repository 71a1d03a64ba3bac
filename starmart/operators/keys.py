"""Gap-free surrogate keys 1..N in a global order, without a one-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves every row
into a single task. Here the key space is cut into ranges instead:

1. a bounded sample of the ordering's columns gives the range bounds, one
   constant array that each row searches by halving: a row's range depends on
   the row alone, and the plan stays the same for any number of ranges;
2. rows are counted per range and the counts summed into start offsets;
3. each range numbers its own rows, and its offset is added.

Tables of every size take this path. Nothing but the sample and one count per
range is global, no copy of the rows is stored, and a lost task is simply
run again. Rows that share their leading columns are told apart by the
following ones, so a heavy leading key is spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys per range; the fullest range then holds little more than its share.
SAMPLE_PER_RANGE = 50

RANGE, _OFFSET = "__key_range", "__key_offset"


def default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _position(columns: Sequence[str]) -> Column:
    """Columns as one value that compares ascending with nulls last."""
    return F.struct(*(x for i, c in enumerate(columns)
                      for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))))


def range_bounds(df: DataFrame, order: Sequence[str], ranges: int) -> list[str]:
    """Up to ``ranges - 1`` positions, as JSON, that cut the rows of ``df`` into about even ranges.

    The sample holds the keys whose hash lies below a limit set from the row
    count, so every task keeps its own share of it and a rerun repeats it.
    """
    if ranges == 1:
        return []
    keys = df.select(_position(order).alias("at"))
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(1, keys.count()))
    limit = F.lit(int(share * (1 << 32)))
    sample = (keys.where(F.shiftrightunsigned(F.xxhash64("at"), 32) < limit)
              .groupBy("at").agg(F.count(F.lit(1)).alias("n"))  # a key of many rows is one row of the sample
              .orderBy("at").select(F.to_json("at").alias("at"), "n").collect())
    total, picked, due = sum(r.n for r in sample), [], 1
    for row, before in zip(sample, accumulate((r.n for r in sample), initial=0)):
        if before * ranges >= due * total:
            picked.append(row["at"])
            due = before * ranges // total + 1
    return picked


def _range_of(df: DataFrame, order: Sequence[str], bounds: list[str]) -> Column:
    """The number of bounds at or below a row's position, found by halving."""
    if not bounds:
        return F.lit(0)
    schema = df.select(F.array(_position(order)).alias("b")).schema["b"].dataType.simpleString()
    sorted_bounds = F.sort_array(F.from_json(F.lit(f"[{','.join(bounds)}]"), schema))  # folded to a constant
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))

    def search(at: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
            F.get(sorted_bounds, found + step - 1) <= at, found + step).otherwise(found))

    place = F.get(F.transform(F.array(_position(order)), search), F.lit(0))  # the position is built once per row
    return F.coalesce(place, F.lit(0))


def with_row_key(df: DataFrame, key: str, order: Sequence[str], start: int | Column = 1,
                 ranges: int | None = None, same_rows: DataFrame | None = None,
                 similar_rows: DataFrame | None = None) -> DataFrame:
    """Add column ``key`` numbering the rows ``start, start+1, ...`` by ``order``.

    ``order`` names columns, compared ascending with nulls last. Rows tied on all
    of them get distinct, arbitrary keys of the tied span. Cheaper plans can
    stand in for ``df`` where it costs joins: ``same_rows`` gives the same
    ordering columns and is counted, ``similar_rows`` gives about the same
    and is sampled for the range bounds.
    """
    counted = df if same_rows is None else same_rows
    place = key_range(counted if similar_rows is None else similar_rows, order, ranges or default_ranges(df))
    return number_ranges(df.select("*", place), key, order, start, counted.select(*order, place))


def key_range(similar_rows: DataFrame, order: Sequence[str], ranges: int) -> Column:
    """The column ``RANGE`` of a row: which of about ``ranges`` even ranges of ``order`` it lies in."""
    return _range_of(similar_rows, order, range_bounds(similar_rows, order, ranges)).alias(RANGE)


def number_ranges(df: DataFrame, key: str, order: Sequence[str], start: int | Column, counted: DataFrame) -> DataFrame:
    """Number rows that carry their ``RANGE``, which may be cut by the leading columns of ``order`` alone.

    ``counted`` has the same ordering columns and ranges, and may be cheaper.
    """
    # true for every row; reading the ordering columns lets Spark reuse the shuffles of the numbered rows
    every_row = F.xxhash64(*order) <= (1 << 63) - 1
    counts = counted.groupBy(RANGE).agg(F.count_if(every_row).alias("__n"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(RANGE, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(RANGE).orderBy(*(F.asc_nulls_last(c) for c in order))
    start = start if isinstance(start, Column) else F.lit(start)
    return (
        df.withColumn(key, F.row_number().over(within))
        .join(F.broadcast(offsets), RANGE)  # one row per range
        .withColumn(key, (start + F.col(_OFFSET) + F.col(key) - 1).cast("bigint"))
        .drop(RANGE, _OFFSET)
    )


def with_small_row_key(df: DataFrame, key: str, order: Sequence[str],
                       start: int | Column = 1) -> DataFrame:
    """Row key for a table whose size is bounded by its domain (calendar days,
    seconds of a day): a plain global window is cheaper than two passes."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    by = Window.orderBy(*(F.asc_nulls_last(c) for c in order))
    return df.withColumn(key, (F.row_number().over(by) - 1 + start_col).cast("bigint"))
