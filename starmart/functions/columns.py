"""Column expressions shared by the dimension, fact and report builders.

All of them are built-in Spark expressions, so they compile into the
surrounding whole-stage-codegen span; none needs a Python worker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The run date: a fixed date when given, else the session's current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def calendar_year_diff(later: Column, earlier: Column) -> Column:
    """Whole calendar years between two dates, ignoring month and day."""
    return (F.year(later) - F.year(earlier)).cast("bigint")


def first_token(text: Column) -> Column:
    """Text before the first space; the whole text when it has none."""
    return F.substring_index(text, " ", 1)


def century(year: Column) -> Column:
    """Year divided by 100, rounded up: 2000 -> 20, 2001 -> 21."""
    return F.ceil(year / F.lit(100)).cast("bigint")


def decade(year: Column) -> Column:
    """Year divided by 10, rounded down: 2021 -> 202."""
    return F.floor(year / F.lit(10)).cast("bigint")


def whole_second(ts: Column) -> Column:
    """Second of the minute with any fraction dropped."""
    return F.second(ts).cast("bigint")


def time_parts(ts: Column) -> list[Column]:
    return [
        F.hour(ts).cast("bigint").alias("hour"),
        F.minute(ts).cast("bigint").alias("minute"),
        whole_second(ts).alias("second"),
    ]


def date_parts(d: Column) -> list[Column]:
    """day, month, year, century, decade and quarter of a date column."""
    return [
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.month(d).cast("bigint").alias("month"),
        F.year(d).cast("bigint").alias("year"),
        century(F.year(d)).alias("century"),
        decade(F.year(d)).alias("decade"),
        F.quarter(d).cast("bigint").alias("quarter"),
    ]


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity x unit price as an exact decimal(31,2); null when a factor is null."""
    return (quantity.cast("bigint") * unit_price).cast("decimal(31,2)")


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def mean_cents_half_away(total: Column, count: Column) -> Column:
    """total / count rounded once to cents, halves away from zero, exactly.

    ``total`` is a decimal amount with two places and ``count`` a positive
    integer. The quotient is formed in integer cents, so no intermediate
    rounding happens (a decimal ``avg`` would round to six places first).
    Null when ``count`` is zero or null or ``total`` is null.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = (F.abs(cents) * F.lit(2) + n).cast("decimal(38,0)")
    den = (n * F.lit(2)).cast("decimal(38,0)")
    # (num - num % den) is a multiple of den, so the division below is exact.
    rounded = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    return F.when(n > 0, (signed / F.lit(100)).cast(MONEY_SUM))
