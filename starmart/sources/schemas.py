"""Declared schemas of the music-store sources.

Every source is a flat table. Column order matters: CSV extracts bind columns by
position. A string column carries its declared maximum length in characters;
staging rejects rows that exceed it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


def _long(name: str) -> Column:
    return Column(name, T.LongType())


def _text(name: str, n: int) -> Column:
    return Column(name, T.StringType(), n)


def _ts(name: str) -> Column:
    return Column(name, T.TimestampNTZType())


def _money(name: str) -> Column:
    return Column(name, MONEY)


# Declared column lists of the source system, in file order, with the
# declared string lengths (VARCHAR(n)) of each text column.
SOURCES: dict[str, tuple[Column, ...]] = {
    "employee": (
        _long("EmployeeId"), _text("LastName", 20), _text("FirstName", 20),
        _text("Title", 30), _long("ReportsTo"), _ts("BirthDate"), _ts("HireDate"),
        _text("Address", 70), _text("City", 40), _text("State", 40),
        _text("Country", 40), _text("PostalCode", 10), _text("Phone", 24),
        _text("Fax", 24), _text("Email", 60),
    ),
    "store_customer": (
        _long("CustomerId"), _text("FirstName", 40), _text("LastName", 20),
        _text("Company", 80), _text("Address", 70), _text("City", 40),
        _text("State", 40), _text("Country", 40), _text("PostalCode", 10),
        _text("Phone", 24), _text("Fax", 24), _text("Email", 60),
        _long("SupportRepId"),
    ),
    "invoice": (
        _long("InvoiceId"), _long("CustomerId"), _ts("InvoiceDate"),
        _text("BillingAddress", 70), _text("BillingCity", 40),
        _text("BillingState", 40), _text("BillingCountry", 40),
        _text("BillingPostalCode", 10), _money("Total"),
    ),
    "invoice_line": (
        _long("InvoiceLineId"), _long("InvoiceId"), _long("TrackId"),
        _money("UnitPrice"), _long("Quantity"),
    ),
    "track": (
        _long("TrackId"), _text("Name", 200), _long("AlbumId"), _long("MediaTypeId"),
        _long("GenreId"), _text("Composer", 220), _long("Milliseconds"),
        _long("Bytes"), _money("UnitPrice"),
    ),
    "media_type": (_long("MediaTypeId"), _text("Name", 120)),
    "genre": (_long("GenreId"), _text("Name", 120)),
    "playlist": (_long("PlaylistId"), _text("Name", 120)),
    "playlist_track": (_long("PlaylistId"), _long("TrackId")),
    "album": (_long("AlbumId"), _text("Title", 160), _long("ArtistId")),
    "artist": (_long("ArtistId"), _text("Name", 120)),
    "album_revision": (_long("AlbumId"), _text("Title", 160), _long("ArtistId")),
}

# The sources a nightly star build stages (the album revision feeds refreshes only).
STAR_SOURCES = (
    "employee", "store_customer", "invoice", "invoice_line", "track", "media_type",
    "genre", "playlist", "playlist_track", "album", "artist",
)


def struct_type(source: str) -> T.StructType:
    """The declared schema of a source as a Spark ``StructType``."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in SOURCES[source]])


def text_limits(source: str) -> list[tuple[str, int]]:
    """(column, declared length) for every length-limited text column of a source."""
    return [(c.name, c.max_length) for c in SOURCES[source] if c.max_length is not None]


def key_column(source: str) -> str:
    """The first column of a source, which identifies its rows."""
    return SOURCES[source][0].name
