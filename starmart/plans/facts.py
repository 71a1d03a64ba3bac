"""The sales fact, in the conformed grain and in the source system's literal grain.

Plan shape (conformed)::

    invoice --inner-- customer --left-- employee ids
            --left-- min(adressId) per street
            --left-- dim_date (by date) --left-- dim_time (by h, m, s)
        => one row of keys per invoice            (invoice-sized, no line shuffle)
    invoice_line --inner-- invoice keys (InvoiceId)
                 --semi--  track ids (TrackId)    (AQE splits the hot track)
        => surviving lines; salesId from the range-partitioned keyer.

Every dimension key is resolved at invoice level before the lines are touched,
so the largest table takes part in just two joins. The date and time
dimensions are bounded by the calendar and the clock; adaptive execution
broadcasts them once their real size is known.

The literal grain repeats each line once per date row, time row and address
row it matches, where the date and time dimensions hold one row per invoice.
A line's multiplicity is ``w = max(1, d) * max(1, t) * max(1, a)``. The
weighted form (one row per conformed line plus ``w``) carries everything the
reports need without materialising ``w`` copies; ``expand_literal_fact``
materialises the row-per-combination table when it is really wanted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import line_total, time_parts
from starmart.operators.keys import RANGE, default_ranges, key_range, number_ranges, with_row_key
from starmart.sources.staging import SourceSet

FACT_COLUMNS = (
    "salesId", "Quantity", "UnitPrice", "Total", "dateId", "timeId", "customerId",
    "employeeId", "adressId", "dim_tracks_trackId",
)

FACT_SCHEMA = (
    "salesId bigint, Quantity bigint, UnitPrice decimal(10,2), Total decimal(31,2), dateId bigint, timeId bigint, "
    "customerId bigint, employeeId bigint, adressId bigint, dim_tracks_trackId bigint"
)

FACT_ORDER = ("InvoiceId", "InvoiceLineId", "dim_tracks_trackId", "Quantity", "UnitPrice")
LINE_IDS = ("InvoiceId", "InvoiceLineId")
LITERAL_ORDER = FACT_ORDER + ("dateId", "timeId", "adressId")


WEIGHT_TYPE = "decimal(38,0)"


def first_address_per_street(addresses: DataFrame) -> DataFrame:
    """Smallest adressId per street: the one address a billing address resolves to."""
    return addresses.groupBy("street").agg(F.min("adressId").alias("adressId"))


def customer_reps(src: SourceSet) -> DataFrame:
    """(CustomerId, employeeId) per staged customer: the rep when it is a staged employee.

    Resolved on the customer table, which is far smaller than the invoices; a
    few reps own most customers, so this keeps that skewed lookup small.
    """
    cust = src["store_customer"].select("CustomerId", "SupportRepId")
    reps = src["employee"].select(F.col("EmployeeId").alias("employeeId"))
    return cust.join(reps, F.col("SupportRepId") == F.col("employeeId"), "left").select(
        "CustomerId", "employeeId")


LOOKUP_KEYS = ("adressId", "dateId", "timeId")


def invoice_keys(src: SourceSet, dims: Mapping[str, DataFrame], need=LOOKUP_KEYS) -> DataFrame:
    """One row per staged invoice of a staged customer, with its fact keys.

    Columns: InvoiceId, InvoiceDate, customerId, employeeId, and those of
    adressId, dateId and timeId named in ``need``. A report that reads none
    of the date, time or address keys neither builds those dimensions nor
    joins them. Dates and times of day are few whatever the number of
    invoices, so these two are broadcast and the invoices stay where they are.
    """
    inv = src["invoice"].select("InvoiceId", "CustomerId", "InvoiceDate", "BillingAddress")
    ts = F.col("InvoiceDate")
    keys = inv.join(customer_reps(src), "CustomerId", "inner").withColumnRenamed(
        "CustomerId", "customerId")
    if "adressId" in need:
        keys = keys.join(first_address_per_street(dims["dim_addresses"]),
                         F.col("BillingAddress") == F.col("street"), "left")
    if "dateId" in need:
        dates = dims["dim_date"].select("dateId", F.col("date").alias("__date"))
        keys = keys.join(F.broadcast(dates),
                         ts.cast("date") == F.col("__date"), "left")
    if "timeId" in need:
        keys = keys.select("*", *time_parts(ts)).join(
            F.broadcast(dims["dim_time"].select("timeId", "hour", "minute", "second")),
            ["hour", "minute", "second"], "left")
    return keys.select("InvoiceId", "InvoiceDate", "customerId", "employeeId",
                       *[k for k in LOOKUP_KEYS if k in need])


def kept_lines(src: SourceSet) -> DataFrame:
    """Staged lines whose invoice, customer and track all exist (repeats kept)."""
    inv = src["invoice"].select("InvoiceId", "CustomerId")
    cust = src["store_customer"].select("CustomerId")
    kept_invoices = inv.join(cust, "CustomerId", "left_semi").select("InvoiceId")
    return (
        src["invoice_line"]
        .join(kept_invoices, "InvoiceId", "left_semi")
        .join(src["track"].select("TrackId"), "TrackId", "left_semi")
    )


def fact_rows(src: SourceSet, dims: Mapping[str, DataFrame],
              invoice_weights: DataFrame | None = None, need=LOOKUP_KEYS,
              check_tracks: bool = True, invoice_range: Column | None = None) -> DataFrame:
    """Surviving invoice lines with their keys, without ``salesId``.

    Also carries InvoiceId and InvoiceLineId, the leading ``salesId`` order.
    Reports read this form directly: none of them needs ``salesId``. ``need``
    names the lookup keys (adressId, dateId, timeId) to resolve; the others
    are left out. With ``invoice_weights`` (InvoiceId, w) each row also
    carries its weight ``w``, attached at invoice level before the lines are
    joined. Without ``check_tracks`` lines of unknown tracks are included: a
    report that sums per track and then joins the tracks drops their few sums
    there, and the lines need no shuffle by track. ``invoice_range``, a
    ``RANGE`` of InvoiceId, is found once per invoice and carried by its lines.
    """
    keys = invoice_keys(src, dims, need)
    extra = []
    if invoice_weights is not None:
        keys = keys.join(invoice_weights, "InvoiceId", "inner")
        extra = ["w"]
    if invoice_range is not None:
        keys = keys.select("*", invoice_range)
        extra = [*extra, RANGE]
    lines = src["invoice_line"].join(keys.drop("InvoiceDate"), "InvoiceId", "inner")
    if check_tracks:
        lines = lines.join(src["track"].select("TrackId"), "TrackId", "left_semi")
    return (
        lines.select(
            "InvoiceId", "InvoiceLineId", "Quantity", "UnitPrice",
            line_total(F.col("Quantity"), F.col("UnitPrice")).alias("Total"),
            *[k for k in ("dateId", "timeId") if k in need], "customerId", "employeeId",
            *[k for k in ("adressId",) if k in need],
            F.col("TrackId").alias("dim_tracks_trackId"), *extra,
        )
    )


def numbered_rows(src: SourceSet, dims: Mapping[str, DataFrame], invoice_weights: DataFrame | None = None,
                  start: int = 1) -> DataFrame:
    """``fact_rows`` with their ``salesId`` from ``start``.

    An invoice has few lines, so the key ranges are cut by InvoiceId alone and
    looked up per invoice, not per line. The joins run twice: to count the
    ranges and to number them. The lookups add keys, never rows, so the count
    leaves them out.
    """
    lines = src["invoice_line"]
    place = key_range(lines, FACT_ORDER[:1], default_ranges(lines))
    rows = fact_rows(src, dims, invoice_weights, invoice_range=place)
    return number_ranges(rows, "salesId", FACT_ORDER, start, fact_rows(src, dims, need=(), invoice_range=place))


def fact_sales(src: SourceSet, dims: Mapping[str, DataFrame],
               invoice_weights: DataFrame | None = None, with_line_ids: bool = False) -> DataFrame:
    """The fact with gap-free salesIds in its order; with ``invoice_weights``, also ``w``.

    ``with_line_ids`` keeps the columns of ``LINE_IDS``, by which a stored fact knows its lines again.
    """
    numbered = numbered_rows(src, dims, invoice_weights)
    return numbered.select(*FACT_COLUMNS, *(["w"] if invoice_weights is not None else []),
                           *(LINE_IDS if with_line_ids else []))


# ---------------------------------------------------------------- literal grain

def literal_invoice_weights(src: SourceSet, dim_addresses: DataFrame,
                            with_counts: bool = False) -> DataFrame:
    """Per staged invoice: d, t, a match counts and the multiplicity w.

    d counts staged invoices on the same date, t those at the same time of day
    (any date), a the addresses whose street equals the billing address. The
    count tables are bounded by the calendar, the clock and the address
    dimension, and each is an aggregate with map-side combine.
    """
    inv = src["invoice"].select("InvoiceId", "InvoiceDate", "BillingAddress")
    ts = F.col("InvoiceDate")
    dated = inv.where(ts.isNotNull())
    d_counts = dated.groupBy(ts.cast("date").alias("date")).agg(F.count(F.lit(1)).alias("d"))
    t_counts = dated.select(*time_parts(ts)).groupBy("hour", "minute", "second").agg(
        F.count(F.lit(1)).alias("t"))
    a_counts = dim_addresses.groupBy("street").agg(F.count(F.lit(1)).alias("a"))
    one = F.lit(1).cast(WEIGHT_TYPE)
    return (
        inv.select("InvoiceId", "BillingAddress", ts.cast("date").alias("date"), *time_parts(ts))
        .join(d_counts, "date", "left")
        .join(t_counts, ["hour", "minute", "second"], "left")
        .join(a_counts, F.col("BillingAddress") == F.col("street"), "left")
        .select(
            "InvoiceId",
            *([F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("d", "t", "a")]
              if with_counts else []),
            (F.greatest(one, F.coalesce(F.col("d").cast(WEIGHT_TYPE), one))
             * F.greatest(one, F.coalesce(F.col("t").cast(WEIGHT_TYPE), one))
             * F.greatest(one, F.coalesce(F.col("a").cast(WEIGHT_TYPE), one)))
            .cast(WEIGHT_TYPE).alias("w"),
        )
    )


def weighted_fact_rows(src: SourceSet, dims: Mapping[str, DataFrame], need=LOOKUP_KEYS,
                       check_tracks: bool = True) -> DataFrame:
    """Conformed fact rows, each with its literal multiplicity ``w``.

    ``sum(w * x)`` over these rows equals ``sum(x)`` over the literal fact, and
    ``sum(w)`` its row count, without materialising the repeated rows.
    """
    weights = literal_invoice_weights(src, dims["dim_addresses"])
    return fact_rows(src, dims, weights, need, check_tracks)


def expand_literal_fact(src: SourceSet, dim_date_lit: DataFrame, dim_time_lit: DataFrame,
                        dim_addresses: DataFrame) -> DataFrame:
    """The literal fact, one row per (line, date row, time row, address row).

    Row counts grow with the square of the invoices per date and per time of
    day; prefer ``weighted_fact_rows`` for anything but an export.
    """
    inv = src["invoice"].select("InvoiceId", "InvoiceDate", "BillingAddress")
    ts = F.col("InvoiceDate")
    combos = (
        inv.select("InvoiceId", "BillingAddress", ts.cast("date").alias("date"), *time_parts(ts))
        .join(dim_date_lit.select("dateId", "date"), "date", "left")
        .join(dim_time_lit.select("timeId", "hour", "minute", "second"),
              ["hour", "minute", "second"], "left")
        .join(dim_addresses.select("adressId", "street"),
              F.col("BillingAddress") == F.col("street"), "left")
        .select("InvoiceId", "dateId", "timeId", "adressId")
    )
    conformed = fact_rows_without_lookups(src)
    rows = conformed.join(combos, "InvoiceId", "inner")
    return with_row_key(rows, "salesId", LITERAL_ORDER).select(*FACT_COLUMNS)


def fact_rows_without_lookups(src: SourceSet) -> DataFrame:
    """Surviving lines with customer, employee and track keys only."""
    inv = src["invoice"].select("InvoiceId", "CustomerId")
    inv_keys = inv.join(customer_reps(src), "CustomerId", "inner").select(
        "InvoiceId", F.col("CustomerId").alias("customerId"), "employeeId")
    return (
        src["invoice_line"]
        .join(inv_keys, "InvoiceId", "inner")
        .join(src["track"].select("TrackId"), "TrackId", "left_semi")
        .select(
            "InvoiceId", "InvoiceLineId", "Quantity", "UnitPrice",
            line_total(F.col("Quantity"), F.col("UnitPrice")).alias("Total"),
            "customerId", "employeeId", F.col("TrackId").alias("dim_tracks_trackId"),
        )
    )
