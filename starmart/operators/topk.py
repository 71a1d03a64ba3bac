"""Exact top-n per group that stays spread out when one group is huge.

A plain ``row_number() over (partition by g order by ...)`` sorts each whole
group in one task; a genre holding a third of all tracks would then be ranked
by a single task. Here every group is first split into ``salt`` sub-groups by
a hash of a tie-breaking column, each sub-group keeps its own top n, and only
those ``salt * n`` candidates per group meet in the final ranking. Because the
order is total (it ends in a unique column), every member of a group's top n
is also in the top n of its sub-group, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    salt_col: str, n: int, rank_col: str = "rank",
                    salt: int = 64) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must be total)."""
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt))
    local = (
        df.withColumn("__salt", bucket)
        .withColumn("__r", F.row_number().over(
            Window.partitionBy(*group_cols, "__salt").orderBy(*order)))
        .where(F.col("__r") <= n)
        .drop("__salt", "__r")
    )
    return (
        local.withColumn(rank_col, F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)).cast("bigint"))
        .where(F.col(rank_col) <= n)
    )
