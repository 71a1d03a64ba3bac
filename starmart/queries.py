"""Ready-to-run jobs: each takes a session and the folder of raw extracts and
returns the result as a lazy DataFrame.

The star is derived on the fly from the staged sources; the same builders run
inside ``starmart.plans.pipeline`` over saved tables. ``RUN_DATE`` is the run
date used for employee ages unless a caller passes another ``as_of``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import hierarchy as H
from starmart.plans import active_customers as AC
from starmart.plans import analytics as A
from starmart.plans import approx as AP
from starmart.plans import customer_paths as CP
from starmart.plans import dimensions as D
from starmart.plans import pipeline as P
from starmart.plans import facts as FX
from starmart.plans import forecast as FC
from starmart.plans import refresh as RF
from starmart.plans import reports as R
from starmart.plans import royalties as RY
from starmart.session import fresh_dir, written
from starmart.sources import staging as S
from starmart.streaming.live_sales import LiveSales

RUN_DATE = "2024-12-31"
# Catalog namespace in which refresh jobs make their refreshed tables current.
REFRESH_NAMESPACE = "etl_refresh"
# Catalog namespace of the tables that streams keep current.
STREAM_NAMESPACE = "live"


class _LazyDims(Mapping):
    """A read-only mapping of dimension name to DataFrame, built on first access."""

    def __init__(self, make_builders):
        self._builders = make_builders()
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class Star:
    """Staged sources, dimensions and fact rows of one extract, built lazily."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=RUN_DATE):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.src = S.SourceSet(spark, raw_dir=source_dir)

    @cached_property
    def dims(self) -> Mapping[str, DataFrame]:
        """The conformed dimensions, each built on first use only."""
        return _LazyDims(lambda: {
            **D.build_dimensions(self.src, self.as_of, lazy=True),
            "tracks": lambda: A.track_attributes(*(self.src[s] for s in ("track", "album", "artist", "genre")))})

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows with every key."""
        return FX.fact_rows(self.src, self.dims)

    def fact(self, *need: str) -> DataFrame:
        """Fact rows resolving only the lookup keys (dateId, timeId, adressId) named."""
        return FX.fact_rows(self.src, self.dims, need=need)

    def line_sums(self, *need: str) -> DataFrame:
        """Like ``fact``, for reports that join the tracks after summing per track."""
        return FX.fact_rows(self.src, self.dims, need=need, check_tracks=False)

    def weighted(self, *need: str, check_tracks: bool = True) -> DataFrame:
        """Literal-grain weighted fact rows resolving only the lookup keys named."""
        return FX.weighted_fact_rows(self.src, self.dims, need, check_tracks)

    def __getitem__(self, name: str) -> DataFrame:
        return self.dims[name]


# ------------------------------------------------------------ staging

def stage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, staged and rejected per source, computed in one scan each without writing."""
    return S.staging_summary(spark, source_dir)


def staging_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every over-long text value of the raw sources: table, row id, column, limit, length."""
    checked = ("employee", "store_customer", "invoice", "track", "media_type", "genre",
               "playlist", "album", "artist", "album_revision")
    out = None
    for name in checked:
        part = S.length_violations(spark, source_dir, name)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ dimensions

def _dim(name: str):
    def job(spark: SparkSession, source_dir: str, as_of=RUN_DATE) -> DataFrame:
        return written(spark, Star(spark, source_dir, as_of)[name], name)
    job.__name__ = name
    job.__doc__ = f"Build and write the {name} table of the conformed star."
    return job


dim_albums = _dim("dim_albums")
dim_artist = _dim("dim_artist")
dim_customers = _dim("dim_customers")
dim_employees = _dim("dim_employees")
dim_track_genre = _dim("dim_track_genre")
dim_tracks = _dim("dim_tracks")
dim_genres = _dim("dim_genres")
dim_addresses = _dim("dim_addresses")
dim_time = _dim("dim_time")
dim_date = _dim("dim_date")


def dim_date_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the one-row-per-invoice date dimension."""
    dim = D.dim_date_literal(S.SourceSet(spark, raw_dir=source_dir)["invoice"])
    return written(spark, dim, "dim_date_literal")


def dim_time_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the one-row-per-invoice time dimension."""
    dim = D.dim_time_literal(S.SourceSet(spark, raw_dir=source_dir)["invoice"])
    return written(spark, dim, "dim_time_literal")


def _fact(star: Star) -> DataFrame:
    return FX.fact_sales(star.src, star.dims)


def fact_sales(spark: SparkSession, source_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Build and write the conformed sales fact."""
    return written(spark, _fact(Star(spark, source_dir, as_of)), "fact_sales")


def fact_sales_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal fact expanded to one row per matching date, time and address row (very large)."""
    star = Star(spark, source_dir)
    inv = star.src["invoice"]
    return FX.expand_literal_fact(star.src, D.dim_date_literal(inv), D.dim_time_literal(inv),
                                  star["dim_addresses"])


# ------------------------------------------------------------ the five reports

def _reports(star: Star, weighted: bool) -> dict:
    def rows(*need: str, check_tracks: bool = False) -> DataFrame:
        if weighted:
            return star.weighted(*need, check_tracks=check_tracks)
        return star.fact(*need) if check_tracks else star.line_sums(*need)

    return {
        "genre_track_sales_stats": lambda: R.genre_track_sales_stats(
            rows(), star["dim_tracks"], star["dim_track_genre"], star["dim_genres"]),
        "employee_performance_stats": lambda: R.employee_performance_stats(
            rows(check_tracks=True), star["dim_employees"]),
        "customer_engagement_stats": lambda: R.customer_engagement_stats(
            rows(check_tracks=True), star["dim_customers"]),
        "composer_performance_stats": lambda: R.composer_performance_stats(
            rows(), star["dim_tracks"]),
        "genre_yearly_revenue_stats": lambda: R.genre_yearly_revenue_stats(
            rows("dateId"), star["dim_tracks"], star["dim_track_genre"], star["dim_genres"],
            star["dim_date"]),
    }


def _report(name: str, weighted: bool):
    def job(spark: SparkSession, source_dir: str, as_of=RUN_DATE) -> DataFrame:
        return _reports(Star(spark, source_dir, as_of), weighted)[name]()
    job.__name__ = name + ("_literal" if weighted else "")
    job.__doc__ = (f"The {name} report over the "
                   f"{'literal-grain (weighted)' if weighted else 'conformed'} fact.")
    return job


genre_track_sales_stats = _report("genre_track_sales_stats", False)
employee_performance_stats = _report("employee_performance_stats", False)
customer_engagement_stats = _report("customer_engagement_stats", False)
composer_performance_stats = _report("composer_performance_stats", False)
genre_yearly_revenue_stats = _report("genre_yearly_revenue_stats", False)
genre_track_sales_stats_literal = _report("genre_track_sales_stats", True)
employee_performance_stats_literal = _report("employee_performance_stats", True)
customer_engagement_stats_literal = _report("customer_engagement_stats", True)
composer_performance_stats_literal = _report("composer_performance_stats", True)
genre_yearly_revenue_stats_literal = _report("genre_yearly_revenue_stats", True)


def genre_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: units per genre, most first, from the genre-and-track report."""
    return R.genre_sales_ranking(genre_track_sales_stats(spark, source_dir))


def top_composers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Chart data: the k composer rows with the highest revenue, ranked."""
    return R.top_composers(composer_performance_stats(spark, source_dir), k)


def genre_year_matrix(spark: SparkSession, source_dir: str,
                      years=(2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Chart data: revenue per genre with one column per listed year."""
    star = Star(spark, source_dir)
    by_year = R.genre_yearly_revenue(star.line_sums("dateId"), star["dim_tracks"],
                                     star["dim_track_genre"], star["dim_genres"], star["dim_date"])
    return R.genre_year_matrix(by_year, years)


# ------------------------------------------------------------ analytics

def revenue_by_media_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and sale rows per media type of the sold tracks."""
    star = Star(spark, source_dir)
    return A.revenue_by_media_type(star.line_sums(), star.src["track"], star.src["media_type"])


def revenue_by_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per artist of each sold track's album."""
    star = Star(spark, source_dir)
    return A.revenue_by_artist(star.line_sums(), star.src["track"], star.src["album"],
                               star.src["artist"])


def revenue_by_album(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and sale rows per album of the sold tracks."""
    star = Star(spark, source_dir)
    return A.revenue_by_album(star.line_sums(), star.src["track"], star.src["album"])


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows, units, revenue and distinct buyers per calendar month."""
    star = Star(spark, source_dir)
    return A.monthly_revenue(star.fact("dateId"), star["dim_date"])


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows, units, revenue and distinct buyers per calendar date."""
    star = Star(spark, source_dir)
    return A.daily_sales_summary(star.fact("dateId"), star["dim_date"])


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows, units and revenue per hour of the day."""
    star = Star(spark, source_dir)
    return A.hourly_sales_profile(star.fact("timeId"), star["dim_time"])


def employee_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sale rows per support employee and calendar month."""
    star = Star(spark, source_dir)
    return A.employee_monthly_revenue(star.fact("dateId"), star["dim_date"])


def billing_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sale rows per billing country and year of sale."""
    star = Star(spark, source_dir)
    return A.billing_country_revenue(star.fact(), star.src["invoice"])


def invoice_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per invoice with kept lines: customer, date, lines, units, revenue."""
    star = Star(spark, source_dir)
    return A.invoice_summary(star.fact(), star.src["invoice"])


def playlist_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct known tracks and the revenue of their sales, per playlist."""
    star = Star(spark, source_dir)
    return A.playlist_revenue(star.fact(), star.src["playlist"], star.src["playlist_track"],
                              star.src["track"])


def playlist_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed rows, distinct and unknown tracks and playing time, per playlist."""
    src = S.SourceSet(spark, raw_dir=source_dir)
    return A.playlist_sizes(src["playlist"], src["playlist_track"], src["track"])


def top_tracks_per_genre(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n best-selling tracks by revenue within each genre."""
    star = Star(spark, source_dir)
    return A.top_tracks_per_genre(star.fact(), star["dim_track_genre"], star["dim_genres"],
                                  star.src["track"], n)


def customer_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and revenue per first-purchase year and calendar year."""
    star = Star(spark, source_dir)
    return A.customer_cohort_revenue(star.fact("dateId"), star["dim_date"])


def _genre_year(star: Star) -> DataFrame:
    return R.genre_yearly_revenue(star.line_sums("dateId"), star["dim_tracks"], star["dim_track_genre"],
                                  star["dim_genres"], star["dim_date"])


def genre_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each genre's share of its year's revenue."""
    return A.genre_share_by_year(_genre_year(Star(spark, source_dir)))


def genre_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth of each genre over the calendar year before."""
    return A.genre_yoy_growth(_genre_year(Star(spark, source_dir)))


def customer_churn_risk(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Returning customers with the days since their last purchase against their usual gap between purchases."""
    star = Star(spark, source_dir)
    return CP.customer_churn_risk(star.fact("dateId"), star["dim_date"], as_of)


def genre_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which genres customers discover next after each genre, and how soon."""
    star = Star(spark, source_dir)
    return CP.genre_paths(star.fact("dateId"), star["dim_date"], star["dim_track_genre"], star["dim_genres"])


def composer_royalties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly royalty statements per composer, written; sales that credit nobody are written beside them."""
    star = Star(spark, source_dir)
    sources = star.fact("dateId"), star.src["track"], star["dim_date"]
    written(spark, RY.revenue_without_composer(*sources), "sales_without_composer")
    return written(spark, RY.composer_royalties(*sources), "composer_royalties")


def genre_revenue_forecast(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Each genre's forecast for the months of ``year`` beside what was then sold.

    The fitted model is stored, and so is its total error beside that of
    repeating the year before.
    """
    star = Star(spark, source_dir)
    monthly = written(spark, FC.monthly_revenue(star.fact("dateId"), star["dim_date"], star["dim_track_genre"]),
                      "genre_months")
    model = written(spark, FC.fit(monthly, year), "genre_forecast_model")
    forecast = written(spark, FC.compare(model, monthly, star["dim_genres"], year), "genre_revenue_forecast")
    written(spark, FC.total_errors(forecast, monthly, year), "genre_forecast_errors")
    return forecast


def customers_without_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers who have no sale in the fact."""
    star = Star(spark, source_dir)
    return A.customers_without_purchases(star.fact(), star.src["store_customer"])


def tracks_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tracks that appear in no sale of the fact."""
    star = Star(spark, source_dir)
    return A.tracks_never_sold(star.fact(), star.src["track"])


def customer_rep_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, buying customers and revenue per support rep recorded on customers."""
    star = Star(spark, source_dir)
    return A.customer_rep_workload(star.fact(), star.src["store_customer"],
                                   star.src["employee"])


def track_catalog_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """One catalog row per track with album, artist, genre and media type names."""
    src = S.SourceSet(spark, raw_dir=source_dir)
    return A.track_catalog_enriched(src["track"], src["album"], src["artist"], src["genre"],
                                    src["media_type"])


def sales_by_dimensions(spark: SparkSession, source_dir: str,
                        by=("customer_nationality", "year", "quarter")) -> DataFrame:
    """Units, revenue and sale rows over chosen dimension attributes."""
    star = Star(spark, source_dir)
    need = {A.DIMENSION_ATTRIBUTES[a][1] for a in by} & set(FX.LOOKUP_KEYS)
    return A.sales_by_dimensions(star.fact(*sorted(need)), star.dims, list(by))


def sales_cube(spark: SparkSession, source_dir: str, by=A.CUBE_ATTRIBUTES) -> DataFrame:
    """The sales measures over every combination of the attributes ``by``, with all subtotals."""
    star = Star(spark, source_dir)
    need = {A.DIMENSION_ATTRIBUTES[a][1] for a in by} & set(FX.LOOKUP_KEYS)
    return A.sales_cube(star.fact(*sorted(need)), star.dims, list(by))


def sales_wide_table(spark: SparkSession, source_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Write every sale with the readable attributes of all its dimensions, for dashboards and notebooks."""
    star = Star(spark, source_dir, as_of)
    return written(spark, A.sales_wide_table(_fact(star), star.dims, star["tracks"]), "sales_wide_table")


def tracks_sold_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each pair of tracks is on one invoice, and how far that exceeds chance."""
    return A.tracks_sold_together(FX.kept_lines(S.SourceSet(spark, raw_dir=source_dir)))


def track_suggestions(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Tracks to suggest to each customer, learned from what sells together."""
    src = S.SourceSet(spark, raw_dir=source_dir)
    return A.track_suggestions(FX.kept_lines(src), src["invoice"], n)


# ------------------------------------------------------------ hierarchy

def employee_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every manager above each employee, with the number of steps up."""
    return H.reporting_chain(S.SourceSet(spark, raw_dir=source_dir)["employee"])


def manager_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each employee's own customers and of the whole team below them."""
    star = Star(spark, source_dir)
    employee = star.src["employee"]
    return H.team_revenue(employee, H.reporting_chain(employee), star.fact())


# ------------------------------------------------------------ data quality


# ------------------------------------------------------------ approximate tiles

def approx_customers_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per genre (sketch, within a few percent)."""
    star = Star(spark, source_dir)
    return AP.approx_customers_per_genre(star.fact(), star["dim_track_genre"],
                                         star["dim_genres"])


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per genre."""
    star = Star(spark, source_dir)
    return AP.approx_line_total_quantiles(star.fact(), star["dim_track_genre"],
                                          star["dim_genres"])


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per calendar date (sketch)."""
    star = Star(spark, source_dir)
    return AP.approx_daily_distinct_customers(star.fact("dateId"), star["dim_date"])


# ------------------------------------------------------------ pipeline jobs

def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all twelve sources into a new staging folder; rows read, staged, rejected."""
    return P.stage_all(spark, source_dir, fresh_dir(spark, "staging"))


def staging_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the list of declared-length violations as a table and return it."""
    path = fresh_dir(spark, "violations")
    staging_violations(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def _build(spark, source_dir, as_of=None, literal=False, **kw) -> P.StarBuild:
    suffix = "_literal" if literal else ""
    return P.StarBuild(spark, source_dir, fresh_dir(spark, "star" + suffix), as_of=as_of,
                       literal=literal, star_namespace="etl_staging" + suffix,
                       reporting_namespace="analysis" + suffix, **kw)


def star_build(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Run the nightly job into a new root; (table_name, row_count) of the star.

    ``as_of`` is the run date that ages are counted to, by default today.
    """
    result = _build(spark, source_dir, as_of).run()
    return P.counts_frame(spark, result.counts)


def star_build_literal(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The nightly job in the literal grain; the fact's count is the sum of line weights."""
    result = _build(spark, source_dir, as_of, literal=True).run()
    return P.counts_frame(spark, result.counts, literal=True)


def star_build_restart(spark: SparkSession, source_dir: str,
                       stop_after: str = "dim_tracks", as_of=None) -> DataFrame:
    """Stop a run after ``stop_after`` and resume it; the resumed run finishes the star."""
    first = _build(spark, source_dir, as_of)
    try:
        first.run(stop_after=stop_after)
    except P.StopRequested:
        pass
    resumed = P.StarBuild(spark, source_dir, first.root, run_id=first.run_id, as_of=as_of,
                          star_namespace=first.star_ns, reporting_namespace=first.report_ns)
    return P.counts_frame(spark, resumed.run().counts)


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star, publish the five views, and count what each view returns now."""
    build = _build(spark, source_dir)
    build.run()
    out = None
    for report in P.REPORT_NAMES:
        part = build.view(report).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(report).alias("view_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ refreshes

def scd1_refresh_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the album dimension from the newer album extract (type 1)."""
    src = S.SourceSet(spark, raw_dir=source_dir)
    refreshed, rejected = RF.refresh_albums(D.dim_albums(src["album"]), RF.album_revision_rows(src))
    root = fresh_dir(spark, "album_refresh")
    rejected.write.parquet(f"{root}/quarantine")
    return RF.publish_version(spark, refreshed, root, "dim_albums", REFRESH_NAMESPACE)


def dim_tracks_after_album_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the track dimension against the refreshed album dimension."""
    src = S.SourceSet(spark, raw_dir=source_dir)
    refreshed, _ = RF.refresh_albums(D.dim_albums(src["album"]), RF.album_revision_rows(src))
    root = fresh_dir(spark, "track_rebuild")
    return RF.publish_version(spark, D.dim_tracks(src["track"], refreshed), root, "dim_tracks",
                              REFRESH_NAMESPACE)


# ------------------------------------------------------------ CSV round trips


# ------------------------------------------------------------ streaming


# ------------------------------------------------------------ further star checks and rollups

def star_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per star link that find no, or several, dimension rows."""
    star = Star(spark, source_dir)
    # the fact's keys are derived once and read per link
    keys = written(spark, star.fact_rows.select(*(fact_key for fact_key, *_ in A.STAR_LINKS)), "fact_keys")
    return A.star_key_integrity(keys, star.dims)


def employee_nationality_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and sale rows per support-employee nationality and year."""
    star = Star(spark, source_dir)
    return A.sales_by_dimensions(star.fact("dateId"), star.dims, ["employee_nationality", "year"])


def literal_line_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per kept line: how many literal date, time and address rows it matches, and its weight."""
    star = Star(spark, source_dir)
    counts = FX.literal_invoice_weights(star.src, star["dim_addresses"], with_counts=True)
    return FX.kept_lines(star.src).join(counts, "InvoiceId").select(
        "InvoiceLineId", "InvoiceId", "d", "t", "a", "w")
