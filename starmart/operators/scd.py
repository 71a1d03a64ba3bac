"""Slowly changing dimension refreshes and keyed appends.

* Type 0 (``scd0_refresh``): stored rows never change; incoming rows whose key
  is not stored are added.
* Type 1 (``scd1_refresh``): incoming rows replace stored rows of the same key,
  without history; other stored rows stay.
* Keyed append (``append_numbered``): new members of a dimension with a
  surrogate key are numbered after the stored maximum, never renumbering
  stored rows.

Keys compare null-safely (two nulls are the same key). All three are an anti
join plus a union, so they shuffle each side once on the key and never
collect a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_row_key, with_small_row_key


def _null_safe_on(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key does not occur in ``existing`` (nulls equal)."""
    return rows.alias("__r").join(
        existing.select(*keys).alias("__e"), _null_safe_on(keys, "__r", "__e"), "left_anti"
    ).select(*[F.col(f"__r.{c}").alias(c) for c in rows.columns])


def scd0_refresh(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-0 refresh: keep every stored row, add incoming rows of unseen keys."""
    return current.unionByName(anti_join(incoming.select(*current.columns), current, keys))


def scd1_refresh(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 refresh: incoming rows overwrite stored rows of the same key."""
    return incoming.select(*current.columns).unionByName(anti_join(current, incoming, keys))


def reject_ambiguous(incoming: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split distinct incoming rows into (accepted, rejected): a key carried by
    more than one distinct row is ambiguous and rejected as a whole."""
    distinct_rows = incoming.distinct()
    versions = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__versions"))
    tagged = distinct_rows.alias("__d").join(
        versions.alias("__v"), _null_safe_on(keys, "__d", "__v"), "inner"
    ).select(*[F.col(f"__d.{c}").alias(c) for c in distinct_rows.columns], "__versions")
    accepted = tagged.where(F.col("__versions") == 1).drop("__versions")
    rejected = tagged.where(F.col("__versions") > 1).drop("__versions")
    return accepted, rejected


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending, nulls last).

    Done as an aggregate of a struct (min_by), which combines map-side, so a
    key shared by a third of the rows still costs one small partial per task.
    """
    others = [c for c in rows.columns if c not in keys]
    # (is null, value) pairs make the struct order "ascending, nulls last".
    ranked = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])
    picked = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), ranked).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *rows.columns)


def append_numbered(current: DataFrame, incoming: DataFrame, key_col: str,
                    natural_key: Sequence[str], order: Sequence[str],
                    bounded: bool = False) -> DataFrame:
    """Add incoming members whose natural key is not stored, numbered after the
    stored maximum of ``key_col`` in ``order``; stored rows keep their keys.

    ``incoming`` has the columns of ``current`` except ``key_col`` (plus any
    columns named in ``order``). When several incoming rows share a natural
    key, the first in ``order`` wins. ``bounded`` marks dimensions whose size
    is capped by their domain (dates, times of day), numbered by a plain window.
    """
    fresh = first_per_key(anti_join(incoming, current, natural_key), natural_key, order)
    start = current.agg(F.max(key_col)).first()[0] or 0  # one scalar
    number = with_small_row_key if bounded else with_row_key
    numbered = number(fresh, key_col, order, start=start + 1)
    return current.unionByName(numbered.select(*current.columns))
