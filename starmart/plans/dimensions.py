"""Dimension builders of the sales star.

Each builder takes staged sources (see ``starmart.sources.staging.SourceSet``)
and returns a lazy DataFrame. ``distinct()`` is over the whole output row, as
in the source system: an id listed with two attribute sets stays twice and
multiplies later joins.

Two grains exist for the date and time dimensions:

* conformed (``dim_date``, ``dim_time``): one row per distinct calendar date or
  time of day, so every invoice line joins to exactly one row;
* literal (``dim_date_literal``, ``dim_time_literal``): one row per invoice, as
  the source system stored them; see ``starmart.plans.facts`` for the fan-out
  this causes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import (
    as_of_date, calendar_year_diff, date_parts, first_token, time_parts, whole_second,
)
from starmart.operators.keys import with_row_key, with_small_row_key
from starmart.sources.staging import SourceSet


def dim_albums(album: DataFrame) -> DataFrame:
    return album.select(
        F.col("AlbumId"), F.col("Title").alias("album_title"), F.col("ArtistId").alias("artistId")
    ).distinct()


def dim_artist(artist: DataFrame) -> DataFrame:
    return artist.select(
        F.col("ArtistId").alias("artistId"), F.col("Name").alias("artist_name")
    ).distinct()


def dim_customers(customer: DataFrame) -> DataFrame:
    return customer.select(
        F.col("CustomerId").alias("customerId"),
        F.lit(None).cast("bigint").alias("customer_age"),
        F.lit(None).cast("string").alias("customer_gender"),
        F.col("Country").alias("customer_nationality"),
    ).distinct()


def dim_employees(employee: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Employees with their age in calendar years at ``as_of`` (the run date)."""
    return employee.select(
        F.col("EmployeeId").alias("employeeId"),
        calendar_year_diff(as_of_date(as_of), F.col("BirthDate").cast("date")).alias("employee_age"),
        F.col("Country").alias("employee_nationality"),
        F.lit(None).cast("string").alias("employee_gender"),
    ).distinct()


def dim_track_genre(track: DataFrame, genre: DataFrame) -> DataFrame:
    """Track-genre bridge: a semi join, so repeated genre rows never repeat pairs."""
    return (
        track.select("TrackId", "GenreId")
        .join(genre.select("GenreId"), "GenreId", "left_semi")
        .select(F.col("TrackId").alias("dim_track_trackId"),
                F.col("GenreId").alias("dim_genre_genreId"))
        .distinct()
    )


def dim_tracks(track: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks with composer as author and the album title under ``playlistName``.

    ``albums`` is an album dimension (``dim_albums`` or a refreshed one); a
    track whose album id carries two titles yields two rows.
    """
    titles = albums.select(F.col("AlbumId"), F.col("album_title"))
    return (
        track.select("TrackId", "Name", "Composer", "AlbumId")
        .join(titles, "AlbumId", "left")
        .select(
            F.col("TrackId").alias("trackId"),
            F.col("Name").alias("track_name"),
            F.col("Composer").alias("track_author"),
            F.col("AlbumId").alias("albumId"),
            F.col("album_title").alias("playlistName"),
        )
        .distinct()
    )


def dim_genres(genre: DataFrame) -> DataFrame:
    return genre.select(
        F.col("GenreId").alias("genreId"), F.col("Name").alias("genre_name")
    ).distinct()


def address_rows(employee: DataFrame) -> DataFrame:
    """Employees with an address, projected to the address attributes (unnumbered)."""
    return employee.where(F.col("Address").isNotNull()).select(
        F.col("EmployeeId"),
        F.col("Address"),
        first_token(F.col("Address")).alias("street"),
        F.col("PostalCode").alias("postal_code"),
        F.col("City").alias("city"),
        F.col("State").alias("state"),
    )


def dim_addresses(employee: DataFrame) -> DataFrame:
    """One row per employee with an address, numbered by address then employee id."""
    return with_row_key(address_rows(employee), "adressId", ("Address", "EmployeeId")).select(
        "adressId", "street", "postal_code", "city", "state"
    )


def invoice_times(invoice: DataFrame) -> DataFrame:
    """Distinct (hour, minute, whole second) of dated invoices."""
    ts = F.col("InvoiceDate")
    return invoice.where(ts.isNotNull()).select(*time_parts(ts)).distinct()


def dim_time(invoice: DataFrame) -> DataFrame:
    """Conformed time of day: at most 86,400 rows, so a plain window numbers them."""
    return with_small_row_key(invoice_times(invoice), "timeId", ("hour", "minute", "second")).select(
        "timeId", "hour", "minute", "second"
    )


def invoice_dates(invoice: DataFrame) -> DataFrame:
    """Distinct calendar dates of dated invoices."""
    return invoice.where(F.col("InvoiceDate").isNotNull()).select(
        F.col("InvoiceDate").cast("date").alias("date")
    ).distinct()


def with_date_parts(dates: DataFrame) -> DataFrame:
    return dates.select("dateId", "date", *date_parts(F.col("date")))


def dim_date(invoice: DataFrame) -> DataFrame:
    """Conformed calendar: one row per invoice date (a few thousand at most)."""
    return with_date_parts(with_small_row_key(invoice_dates(invoice), "dateId", ("date",)))


def dim_date_literal(invoice: DataFrame) -> DataFrame:
    """One row per invoice, numbered by invoice date, nulls last, then invoice id."""
    rows = invoice.select("InvoiceId", F.col("InvoiceDate").cast("date").alias("date"))
    keyed = with_row_key(rows, "dateId", ("date", "InvoiceId"))
    return with_date_parts(keyed)


def dim_time_literal(invoice: DataFrame) -> DataFrame:
    """One row per invoice, numbered by the full timestamp, nulls last, then invoice id."""
    ts = F.col("InvoiceDate")
    keyed = with_row_key(
        invoice.select("InvoiceId", "InvoiceDate"), "timeId",
        ("InvoiceDate", "InvoiceId"),
    )
    return keyed.select(
        "timeId",
        F.hour(ts).cast("bigint").alias("hour"),
        F.minute(ts).cast("bigint").alias("minute"),
        whole_second(ts).alias("second"),
        ts.cast("date").alias("purchase_date"),
    )


def build_dimensions(src: SourceSet, as_of=None, lazy: bool = False) -> dict:
    """The nine conformed dimensions and the bridge, keyed by table name.

    With ``lazy`` the values are zero-argument builders instead of DataFrames,
    so a caller can build only the dimensions it reads.
    """
    builders = {
        "dim_albums": lambda: dim_albums(src["album"]),
        "dim_artist": lambda: dim_artist(src["artist"]),
        "dim_customers": lambda: dim_customers(src["store_customer"]),
        "dim_employees": lambda: dim_employees(src["employee"], as_of),
        "dim_track_genre": lambda: dim_track_genre(src["track"], src["genre"]),
        "dim_tracks": lambda: dim_tracks(src["track"], dim_albums(src["album"])),
        "dim_genres": lambda: dim_genres(src["genre"]),
        "dim_addresses": lambda: dim_addresses(src["employee"]),
        "dim_time": lambda: dim_time(src["invoice"]),
        "dim_date": lambda: dim_date(src["invoice"]),
    }
    if lazy:
        return builders
    return {name: build() for name, build in builders.items()}
