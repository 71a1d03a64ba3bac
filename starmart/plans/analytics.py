"""Sales analytics over the conformed star beyond the five published reports.

Inputs are fact rows (``facts.fact_rows`` or a saved fact), dimensions and
staged sources. The recurring pattern: aggregate the fact by the narrowest
key a report needs (track, customer, date, invoice) with map-side partial
aggregation, and join the small per-key partials to dimensions afterwards.
Distinct counts are made exact and cheap by grouping on (key, customerId)
first, so the final ``count`` runs over already-distinct pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM
from starmart.operators.keys import with_row_key
from starmart.operators.topk import top_n_per_group
from starmart.plans.reports import per_track
from starmart.session import written


def _track_partials(fact: DataFrame) -> DataFrame:
    return per_track(fact).select("trackId", "n", "units", "revenue")


def revenue_by_media_type(fact: DataFrame, track: DataFrame, media_type: DataFrame) -> DataFrame:
    names = media_type.select("MediaTypeId", F.col("Name").alias("media_type"))
    return (
        _track_partials(fact)
        .join(track.select(F.col("TrackId").alias("trackId"), "MediaTypeId"), "trackId")
        .groupBy("MediaTypeId")
        .agg(F.sum("units").cast("bigint").alias("units"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
             F.sum("n").cast("bigint").alias("sales_rows"))
        .join(names, "MediaTypeId", "left")
        .select("MediaTypeId", "media_type", "units", "revenue", "sales_rows")
    )


def revenue_by_artist(fact: DataFrame, track: DataFrame, album: DataFrame,
                      artist: DataFrame) -> DataFrame:
    """A sale counts once per distinct known artist of its track's album rows."""
    album_artists = album.where(F.col("ArtistId").isNotNull()).select(
        "AlbumId", F.col("ArtistId").alias("artistId")).distinct()
    names = artist.select(F.col("ArtistId").alias("artistId"), F.col("Name").alias("artist_name"))
    return (
        _track_partials(fact)
        .join(track.select(F.col("TrackId").alias("trackId"), "AlbumId"), "trackId")
        .join(album_artists, "AlbumId", "left")
        .groupBy("artistId")
        .agg(F.sum("units").cast("bigint").alias("units"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .join(names, "artistId", "left")
        .select("artistId", "artist_name", "units", "revenue")
    )


def album_titles(album: DataFrame) -> DataFrame:
    """The smallest title per album id (binary, i.e. character-code, order)."""
    return album.groupBy("AlbumId").agg(F.min("Title").alias("album_title"))


def revenue_by_album(fact: DataFrame, track: DataFrame, album: DataFrame) -> DataFrame:
    return (
        _track_partials(fact)
        .join(track.select(F.col("TrackId").alias("trackId"), "AlbumId"), "trackId")
        .groupBy("AlbumId")
        .agg(F.sum("units").cast("bigint").alias("units"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
             F.sum("n").cast("bigint").alias("sales_rows"))
        .join(album_titles(album), "AlbumId", "left")
        .select("AlbumId", "album_title", "units", "revenue", "sales_rows")
    )


def _by_date_customer(fact: DataFrame) -> DataFrame:
    """Dated fact rows pre-aggregated per (dateId, customerId)."""
    return (
        fact.where(F.col("dateId").isNotNull())
        .groupBy("dateId", "customerId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("units"),
             F.sum("Total").alias("revenue"))
    )


def _calendar_summary(fact: DataFrame, dim_date: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        _by_date_customer(fact)
        .join(dim_date.select("dateId", *by), "dateId")
        .groupBy(*by)
        .agg(F.sum("n").cast("bigint").alias("sales_rows"),
             F.sum("units").cast("bigint").alias("units"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
             F.count_distinct("customerId").cast("bigint").alias("customers"))
    )


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return _calendar_summary(fact, dim_date, ["year", "month"])


def daily_sales_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return _calendar_summary(fact, dim_date, ["date"])


def hourly_sales_profile(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    per_time = (
        fact.where(F.col("timeId").isNotNull())
        .groupBy("timeId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("units"),
             F.sum("Total").alias("revenue"))
    )
    return (
        per_time.join(dim_time.select("timeId", "hour"), "timeId")
        .groupBy("hour")
        .agg(F.sum("n").cast("bigint").alias("sales_rows"),
             F.sum("units").cast("bigint").alias("units"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )


def employee_monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = (
        fact.where(F.col("employeeId").isNotNull() & F.col("dateId").isNotNull())
        .groupBy("employeeId", "dateId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Total").alias("revenue"))
    )
    return (
        per_day.join(dim_date.select("dateId", "year", "month"), "dateId")
        .groupBy("employeeId", "year", "month")
        .agg(F.sum("n").cast("bigint").alias("sales_rows"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )


def invoice_summary(fact: DataFrame, invoice: DataFrame) -> DataFrame:
    per_invoice = fact.groupBy("InvoiceId").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("Total").cast(MONEY_SUM).alias("revenue"),
    )
    return per_invoice.join(
        invoice.select("InvoiceId", "CustomerId",
                       F.col("InvoiceDate").cast("date").alias("invoice_date")),
        "InvoiceId",
    ).select("InvoiceId", "CustomerId", "invoice_date", "lines", "units", "revenue")


def billing_country_revenue(fact: DataFrame, invoice: DataFrame) -> DataFrame:
    per_invoice = fact.groupBy("InvoiceId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Total").alias("revenue"))
    return (
        per_invoice.join(
            invoice.select("InvoiceId", F.col("BillingCountry").alias("billing_country"),
                           F.year("InvoiceDate").cast("bigint").alias("year")),
            "InvoiceId")
        .groupBy("billing_country", "year")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
             F.sum("n").cast("bigint").alias("sales_rows"))
    )


def playlist_revenue(fact: DataFrame, playlist: DataFrame, playlist_track: DataFrame,
                     track: DataFrame) -> DataFrame:
    """Each playlist's distinct known tracks and the revenue of the sales of them."""
    pairs = (
        playlist_track.select("PlaylistId", "TrackId").distinct()
        .join(track.select("TrackId"), "TrackId", "left_semi")
    )
    revenue = _track_partials(fact).select(F.col("trackId").alias("TrackId"), "revenue")
    per_playlist = (
        pairs.join(revenue, "TrackId", "left")
        .groupBy("PlaylistId")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tracks"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )
    return (
        playlist.select("PlaylistId", F.col("Name").alias("playlist_name"))
        .join(per_playlist, "PlaylistId", "left")
        .select("PlaylistId", "playlist_name",
                F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks"), "revenue")
    )


def playlist_sizes(playlist: DataFrame, playlist_track: DataFrame, track: DataFrame) -> DataFrame:
    listed = playlist_track.groupBy("PlaylistId", "TrackId").agg(F.count(F.lit(1)).alias("c"))
    known = track.select("TrackId", "Milliseconds", F.lit(True).alias("known"))
    per_playlist = (
        listed.join(known, "TrackId", "left")
        .groupBy("PlaylistId")
        .agg(F.sum("c").cast("bigint").alias("listed_rows"),
             F.count(F.lit(1)).cast("bigint").alias("distinct_tracks"),
             F.count(F.when(F.col("known").isNull(), F.lit(1))).cast("bigint")
             .alias("unknown_tracks"),
             F.sum("Milliseconds").cast("bigint").alias("total_milliseconds"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        playlist.select("PlaylistId").join(per_playlist, "PlaylistId", "left")
        .select("PlaylistId",
                F.coalesce("listed_rows", zero).alias("listed_rows"),
                F.coalesce("distinct_tracks", zero).alias("distinct_tracks"),
                F.coalesce("unknown_tracks", zero).alias("unknown_tracks"),
                "total_milliseconds")
    )


def top_tracks_per_genre(fact: DataFrame, bridge: DataFrame, genres: DataFrame,
                         track: DataFrame, n: int = 5) -> DataFrame:
    """The n tracks with the highest revenue in each genre (ties by track id)."""
    sold = (
        _track_partials(fact).select("trackId", "revenue")
        .join(bridge, F.col("trackId") == F.col("dim_track_trackId"))
        .select(F.col("dim_genre_genreId").alias("genreId"), "trackId", "revenue")
    )
    ranked = top_n_per_group(sold, ["genreId"],
                             [F.desc_nulls_last("revenue"), F.asc("trackId")], "trackId", n)
    return (
        ranked.join(genres, "genreId", "left")
        .join(track.select(F.col("TrackId").alias("trackId"), F.col("Name").alias("track_name")),
              "trackId", "left")
        .select("genreId", "genre_name", "rank", "trackId", "track_name",
                F.col("revenue").cast(MONEY_SUM).alias("revenue"))
    )


def customer_cohort_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_year = (
        _by_date_customer(fact)
        .join(dim_date.select("dateId", "year"), "dateId")
        .groupBy("customerId", "year")
        .agg(F.sum("revenue").alias("revenue"))
    )
    with_cohort = per_year.withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy("customerId")))
    return (
        with_cohort.groupBy(F.col("cohort_year").cast("bigint").alias("cohort_year"),
                            F.col("year").cast("bigint").alias("year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )


def genre_share_by_year(genre_year: DataFrame) -> DataFrame:
    """Share of each genre in its year's revenue; the input has genres x years rows."""
    year_total = F.sum("Total_Revenue").over(Window.partitionBy("Year"))
    share = F.col("Total_Revenue").cast("double") / year_total.cast("double")
    return genre_year.select(
        "Genre", "Year", "Total_Revenue",
        F.when(F.col("Total_Revenue").isNotNull() & (year_total != 0), share).alias("share"),
    )


def genre_yoy_growth(genre_year: DataFrame) -> DataFrame:
    prev = genre_year.select(
        "Genre", (F.col("Year") + 1).alias("Year"), F.col("Total_Revenue").alias("prev_revenue"))
    growth = F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - F.lit(1.0)
    return (
        genre_year.select("Genre", "Year", F.col("Total_Revenue").alias("revenue"))
        .join(prev, ["Genre", "Year"], "left")
        .select("Genre", "Year", "revenue", "prev_revenue",
                F.when(F.col("prev_revenue") != 0, growth).alias("growth"))
    )


def customers_without_purchases(fact: DataFrame, customer: DataFrame) -> DataFrame:
    return customer.select("CustomerId", "Country", "SupportRepId").join(
        fact.select(F.col("customerId").alias("CustomerId")), "CustomerId", "left_anti")


def tracks_never_sold(fact: DataFrame, track: DataFrame) -> DataFrame:
    return track.select("TrackId", "Name", "AlbumId", "GenreId").join(
        fact.select(F.col("dim_tracks_trackId").alias("TrackId")), "TrackId", "left_anti")


def customer_rep_workload(fact: DataFrame, customer: DataFrame, employee: DataFrame) -> DataFrame:
    per_customer = fact.groupBy(F.col("customerId").alias("CustomerId")).agg(
        F.sum("Total").alias("revenue"), F.lit(True).alias("bought"))
    reps = employee.select(F.col("EmployeeId").alias("SupportRepId"),
                           F.lit(True).alias("known")).distinct()
    return (
        customer.select("CustomerId", "SupportRepId")
        .join(per_customer, "CustomerId", "left")
        .groupBy("SupportRepId")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
             F.count("bought").cast("bigint").alias("customers_with_sales"),
             F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .join(reps, "SupportRepId", "left")
        .select("SupportRepId", F.coalesce("known", F.lit(False)).alias("rep_known"),
                "customers", "customers_with_sales", "revenue")
    )


def track_catalog_enriched(track: DataFrame, album: DataFrame, artist: DataFrame,
                           genre: DataFrame, media_type: DataFrame) -> DataFrame:
    per_album = album.groupBy("AlbumId").agg(F.min("Title").alias("album_title"),
                                            F.min("ArtistId").alias("ArtistId"))
    return (
        track.select("TrackId", F.col("Name").alias("track_name"), "Composer", "Milliseconds",
                     "UnitPrice", "AlbumId", "GenreId", "MediaTypeId")
        .join(per_album, "AlbumId", "left")
        .join(artist.select("ArtistId", F.col("Name").alias("artist_name")), "ArtistId", "left")
        .join(genre.select("GenreId", F.col("Name").alias("genre_name")), "GenreId", "left")
        .join(media_type.select("MediaTypeId", F.col("Name").alias("media_type")),
              "MediaTypeId", "left")
        .select("TrackId", "track_name", "Composer", "Milliseconds", "UnitPrice",
                "album_title", "artist_name", "genre_name", "media_type")
    )


# Where each groupable attribute lives: (dimension table, fact key, dimension key).
DIMENSION_ATTRIBUTES = {
    "customer_nationality": ("dim_customers", "customerId", "customerId"),
    "customer_age": ("dim_customers", "customerId", "customerId"),
    "customer_gender": ("dim_customers", "customerId", "customerId"),
    "employee_age": ("dim_employees", "employeeId", "employeeId"),
    "employee_nationality": ("dim_employees", "employeeId", "employeeId"),
    "date": ("dim_date", "dateId", "dateId"),
    "day": ("dim_date", "dateId", "dateId"),
    "month": ("dim_date", "dateId", "dateId"),
    "year": ("dim_date", "dateId", "dateId"),
    "century": ("dim_date", "dateId", "dateId"),
    "decade": ("dim_date", "dateId", "dateId"),
    "quarter": ("dim_date", "dateId", "dateId"),
    "hour": ("dim_time", "timeId", "timeId"),
    "minute": ("dim_time", "timeId", "timeId"),
    "street": ("dim_addresses", "adressId", "adressId"),
    "city": ("dim_addresses", "adressId", "adressId"),
    "state": ("dim_addresses", "adressId", "adressId"),
    "postal_code": ("dim_addresses", "adressId", "adressId"),
    "second": ("dim_time", "timeId", "timeId"),
    "employee_gender": ("dim_employees", "employeeId", "employeeId"),
    # one row per track, see ``track_attributes``
    "track_name": ("tracks", "dim_tracks_trackId", "trackId"),
    "track_author": ("tracks", "dim_tracks_trackId", "trackId"),
    "album_title": ("tracks", "dim_tracks_trackId", "trackId"),
    "artist_name": ("tracks", "dim_tracks_trackId", "trackId"),
    "genre_name": ("tracks", "dim_tracks_trackId", "trackId"),
}


def sales_by_dimensions(fact: DataFrame, dims: dict[str, DataFrame], by: Sequence[str]
                        ) -> DataFrame:
    """Sum units, revenue and rows over any attributes of the keyed dimensions.

    The fact is first reduced to one row per combination of the fact keys the
    chosen attributes need; each needed dimension is then joined once (left,
    so rows with a missing key keep null attributes and every total survives).
    """
    needed: dict[str, tuple[str, str]] = {}
    for attr in by:
        table, fact_key, dim_key = DIMENSION_ATTRIBUTES[attr]
        needed[table] = (fact_key, dim_key)
    fact_keys = sorted({fk for fk, _ in needed.values()})
    out = fact.groupBy(*fact_keys).agg(
        F.sum("Quantity").alias("units"), F.sum("Total").alias("revenue"),
        F.count(F.lit(1)).alias("n"))
    for table, (fact_key, dim_key) in needed.items():
        attrs = [a for a in by if DIMENSION_ATTRIBUTES[a][0] == table]
        dim = dims[table].select(F.col(dim_key).alias(fact_key), *attrs)
        out = out.join(dim, fact_key, "left")
    return out.groupBy(*by).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("n").cast("bigint").alias("sales_rows"))


# (fact key, dimension table, dimension key) of every star link
STAR_LINKS = (
    ("dateId", "dim_date", "dateId"),
    ("timeId", "dim_time", "timeId"),
    ("customerId", "dim_customers", "customerId"),
    ("employeeId", "dim_employees", "employeeId"),
    ("adressId", "dim_addresses", "adressId"),
    ("dim_tracks_trackId", "dim_tracks", "trackId"),
)


def star_key_integrity(fact: DataFrame, dims: dict[str, DataFrame], links=STAR_LINKS) -> DataFrame:
    """Per fact key: rows carrying it, rows whose key finds no dimension row, and
    rows whose key finds several (each of those multiplies every join on it).

    Both sides are first reduced to one row per key value, so the check costs
    two aggregations and one join of key counts per link.
    """
    out = None
    for fact_key, table, dim_key in links:
        per_key = (fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("k"))
                   .agg(F.count(F.lit(1)).alias("n")))
        matches = dims[table].groupBy(F.col(dim_key).alias("k")).agg(F.count(F.lit(1)).alias("m"))
        part = (
            per_key.join(matches, "k", "left")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
                 F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("unmatched_rows"),
                 F.coalesce(F.sum(F.when(F.col("m") > 1, F.col("n"))), F.lit(0))
                 .cast("bigint").alias("multi_matched_rows"))
            .select(F.lit(fact_key).alias("key_column"), F.lit(table).alias("dimension"),
                    "fact_rows", "unmatched_rows", "multi_matched_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ wide table, cube, baskets

def track_attributes(track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame) -> DataFrame:
    """One row per track: trackId, track_name, track_author, album_title, artist_name, genre_name.

    An album listed with several titles gives its smallest one, so no sale is repeated.
    """
    none = genre.select(F.lit(None).cast("bigint").alias("MediaTypeId"), F.lit(None).cast("string").alias("Name")).limit(0)
    return track_catalog_enriched(track, album, artist, genre, none).select(
        F.col("TrackId").alias("trackId"), "track_name", F.col("Composer").alias("track_author"),
        "album_title", "artist_name", "genre_name")


def sales_wide_table(fact: DataFrame, dims: Mapping[str, DataFrame], tracks: DataFrame) -> DataFrame:
    """Every sale with the readable attributes of its dimensions, one row per fact row."""
    return (
        fact.join(F.broadcast(dims["dim_date"].select("dateId", "date")), "dateId", "left")
        .join(F.broadcast(dims["dim_time"].select("timeId", "hour", "minute", "second")), "timeId", "left")
        .join(dims["dim_customers"].select("customerId", "customer_nationality"), "customerId", "left")
        .join(dims["dim_employees"].select("employeeId", "employee_age", "employee_nationality"), "employeeId", "left")
        .join(dims["dim_addresses"], "adressId", "left")
        .join(tracks, F.col("dim_tracks_trackId") == F.col("trackId"), "left")
        .select("salesId", "Quantity", "UnitPrice", "Total", "date", "hour", "minute", "second", "customerId",
                "customer_nationality", "employeeId", "employee_age", "employee_nationality", "street", "postal_code",
                "city", "state", F.col("dim_tracks_trackId").alias("trackId"), "track_name", "track_author",
                "album_title", "artist_name", "genre_name")
    )


CUBE_ATTRIBUTES = ("genre_name", "track_author", "album_title", "customer_nationality", "year")


# Rows per task from which subtotals are formed; each row enters up to 2 ** (attributes - 1) of them.
CUBE_TASK_ROWS = 100_000


def _add_up(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*(F.sum(c).cast(sums.schema[c].dataType).alias(c)
                                     for c in ("units", "revenue", "sales_rows")))


def _most_even_first(sums: DataFrame, by: Sequence[str]) -> list[str]:
    """The attributes ``by``, first the one whose most frequent value has the fewest rows."""
    largest = reduce(DataFrame.union, (
        sums.groupBy(a).count().agg(F.lit(i).alias("i"), F.coalesce(F.max("count"), F.lit(0)).alias("n"))
        for i, a in enumerate(by)))
    return [by[row.i] for row in sorted(largest.collect(), key=lambda row: (row.n, row.i))]


def sales_cube(fact: DataFrame, dims: Mapping[str, DataFrame], by: Sequence[str] = CUBE_ATTRIBUTES) -> DataFrame:
    """Units, revenue and sale rows for every subset of the attributes ``by``, totals included.

    ``grouped_by`` names the subset, which tells a subtotal from a missing value.
    The fact is summed to one row per full combination first; subtotals are sums of those.
    All subsets that hold one attribute are formed where the rows of its values
    lie together, so each row is shuffled once for them and not once for each.
    The other subsets are formed likewise from the sums without that attribute.
    """
    spark = fact.sparkSession
    sums = written(spark, sales_by_dimensions(fact, dims, by), "sales-sums")
    left, parts = _most_even_first(sums, by), []
    while left:
        lead, *left = left
        summed_over = {a: F.col("level").bitwiseAND(F.lit(1 << i)) != 0 for i, a in enumerate(left)}
        grouped = [F.lit(a) if a == lead else F.when(~summed_over[a], F.lit(a)) for a in by if a == lead or a in left]
        rows = (
            sums.repartition(sums.count() // CUBE_TASK_ROWS + 1, lead)
            .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit((1 << len(left)) - 1))))
            .withColumns({a: F.when(~over, F.col(a)) for a, over in summed_over.items()})
        )
        parts.append(_add_up(rows, lead, "level", *left).withColumn(
            "grouped_by", F.array_join(F.array_compact(F.array(*grouped)), ",")))
        sums = written(spark, _add_up(sums, *left), "sales-sums")
    parts.append(sums.where("sales_rows is not null").withColumn("grouped_by", F.lit("")))  # no total of no sales
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "grouped_by", *by, "units", "revenue", "sales_rows")


def _baskets(lines: DataFrame) -> DataFrame:
    return lines.select("InvoiceId", "TrackId").distinct()


# Invoice lines per task in which tracks are paired. Pairs hardly repeat within a task, so each takes up memory there.
BASKET_TASK_ROWS = 500_000


def tracks_sold_together(lines: DataFrame) -> DataFrame:
    """Pairs of tracks on common invoices, with how far they exceed chance (lift).

    Pairs are formed within an invoice, so their number follows the invoices'
    lengths and not the tracks' popularity; the hit track is on many invoices,
    but each adds only its own few pairs. The lines are stored and dealt out by
    their number, so more sales make more tasks and not larger ones.
    """
    stored = written(lines.sparkSession, lines.select("InvoiceId", "TrackId"), "basket-lines")
    held = _baskets(stored.repartition(stored.count() // BASKET_TASK_ROWS + 1, "InvoiceId"))
    per_track = held.groupBy("TrackId").agg(F.count(F.lit(1)).alias("n"))
    total = held.select("InvoiceId").distinct().agg(F.count(F.lit(1)).alias("total"))
    pairs = (
        held.select("InvoiceId", F.col("TrackId").alias("track_a"))
        .join(held.select("InvoiceId", F.col("TrackId").alias("track_b")), "InvoiceId")
        .where(F.col("track_a") < F.col("track_b"))
        .groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("invoices"))
    )
    return (
        pairs.join(per_track.select(F.col("TrackId").alias("track_a"), F.col("n").alias("invoices_a")), "track_a")
        .join(per_track.select(F.col("TrackId").alias("track_b"), F.col("n").alias("invoices_b")), "track_b")
        .join(F.broadcast(total))  # one row
        .select("track_a", "track_b", "invoices", "invoices_a", "invoices_b",
                (F.col("invoices").cast("double") * F.col("total")
                 / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift"))
    )


# A track that sells together with more tracks than this is scored once for all customers who have the same such
# tracks. It changes the work, not the result.
MANY_PARTNERS = 10_000


def _shared_scores(own: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scores of all tracks for each set of tracks that some customer of ``own`` has, best first.

    Columns: shared (the set), TrackId, shared_score, shared_because_of and place, from 0 within the set.
    """
    spark = own.sparkSession
    scores = written(spark, (
        own.select("shared", F.explode("shared").alias("own")).distinct()
        .join(pairs, "own").groupBy("shared", "TrackId")
        .agg(F.sum("lift").alias("shared_score"), F.count(F.lit(1)).alias("shared_because_of"))
        .withColumn("worst_first", -F.round("shared_score", 6))), "shared-scores")
    numbered = written(spark, with_row_key(scores, "place", ("shared", "worst_first", "TrackId")), "shared-places")
    first = numbered.groupBy("shared").agg(F.min("place").alias("first"))
    return numbered.join(first, "shared").withColumn("place", F.col("place") - F.col("first")).drop("first", "worst_first")


def track_suggestions(lines: DataFrame, invoices: DataFrame, n: int = 10, min_invoices: int = 2) -> DataFrame:
    """Up to ``n`` tracks per customer that they have not bought, best first.

    A track scores the sum of its lifts over the customer's own tracks, counting
    pairs that sold together on at least ``min_invoices`` invoices, so one chance
    meeting suggests nothing. Ties go to the smaller track id. Columns:
    customerId, rank, trackId, score, because_of (how many own tracks point to it).

    A hit sells together with almost every track and almost everybody has it.
    What such tracks add to the scores is the same for all who have them, so it
    is summed and ordered once. Of that order a customer with ``k`` tracks needs
    the first ``n + k``, since other tracks of theirs only raise a score.
    """
    spark = lines.sparkSession
    sold = tracks_sold_together(lines).where(F.col("invoices") >= min_invoices).select("track_a", "track_b", "lift")
    sold = written(spark, sold, "track-pairs")
    pairs = sold.toDF("own", "TrackId", "lift").union(sold.select("track_b", "track_a", "lift"))
    owned = written(spark, _baskets(lines).join(invoices.select("InvoiceId", "CustomerId"), "InvoiceId")
                    .select("CustomerId", "TrackId").distinct(), "owned-tracks")
    hits = written(spark, pairs.groupBy("own").count().where(F.col("count") > MANY_PARTNERS).select("own"), "hit-tracks")

    own = owned.withColumnRenamed("TrackId", "own")
    with_hits = own.join(hits.withColumn("hit", F.col("own")), "own", "left").groupBy("CustomerId").agg(
        F.sort_array(F.collect_list("hit")).alias("shared"), F.count(F.lit(1)).alias("k")).where(F.size("shared") > 0)
    with_hits = written(spark, with_hits, "customers-with-hits")
    shared = written(spark, _shared_scores(with_hits, pairs.join(hits, "own", "left_semi")), "shared-scores")
    leading = (
        with_hits.select("CustomerId", "shared", F.explode(F.sequence(F.lit(0), F.col("k") + n - 1)).alias("place"))
        .join(shared.hint("merge"), ["shared", "place"])
        .select("CustomerId", "TrackId", F.lit(0.0).alias("lift"), F.lit(None).cast("bigint").alias("own"))
    )
    scored = (
        own.join(pairs.join(hits, "own", "left_anti"), "own").select("CustomerId", "TrackId", "lift", "own")
        .union(leading).groupBy("CustomerId", "TrackId")
        .agg(F.sum("lift").alias("score"), F.count("own").alias("because_of"))
        .join(owned, ["CustomerId", "TrackId"], "left_anti")
        .join(with_hits.drop("k"), "CustomerId", "left")
        .join(shared.drop("place").hint("merge"), ["shared", "TrackId"], "left")
        # sums in another order must not change the ranks
        .withColumn("score", F.round(F.col("score") + F.coalesce("shared_score", F.lit(0.0)), 6))
        .withColumn("because_of", F.col("because_of") + F.coalesce("shared_because_of", F.lit(0)))
    )
    best = Window.partitionBy("CustomerId").orderBy(F.desc("score"), F.asc("TrackId"))
    return (scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= n)
            .select(F.col("CustomerId").alias("customerId"), "rank", F.col("TrackId").alias("trackId"),
                    "score", "because_of"))
