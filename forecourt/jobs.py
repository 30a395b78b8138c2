"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as Parquet (``raw_fuel_prices.parquet``,
``feed_payloads.parquet``, ``retailers.parquet``).  Jobs that maintain tables
write them below the session's warehouse directory (see ``forecourt.session``)
and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.plans import history as H
from forecourt.plans import marts as M
from forecourt.plans import raw_reports as R
from forecourt.plans import staging as S
from forecourt.plans.archiving import LONG_TERM, RAW as RAW_ROWS, archive_old
from forecourt.plans.nearby import cheapest_nearby
from forecourt.plans.publishing import PUBLISHED, PUBLISHED_SCHEMA, publish_prices
from forecourt.plans.quality import quality_report, quality_violations
from forecourt.plans.stations import attribute_changes, last_seen_days, station_dimension
from forecourt.schemas import RAW_SCHEMA, STAGED_COLUMNS
from forecourt.session import new_table_folder
from forecourt.sources.parts import DayTables, PartedTables, parts_for
from forecourt.sources.raw import conform_raw, deduplicate_raw
from forecourt.sources.tables import publish_view, read_table, replace_table

RAW = "raw_fuel_prices"
FEEDS = "feed_payloads"
RETAILERS = "retailers"

# Day of the point-in-time price lookup.
PRICES_ON_DAY = dt.date(2025, 12, 15)
# A current price is stale when it has stood for more than so many days.
STALE_AFTER_DAYS = 14
# Day of the as-of history rebuild: rows loaded before the next midnight count.
HISTORY_AS_OF_DAY = dt.date(2025, 12, 1)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage(_raw(spark, folder))


# --- staging and audit --------------------------------------------------------


def staged_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows typed, one for one, published as the view ``staged_prices``."""
    return publish_view(_staged(spark, folder), "staged_prices")


def staged_prices_numeric_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows where every price equal to zero, however written, is missing."""
    return S.stage(_raw(spark, folder), numeric_zero=True)


def staged_prices_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Staging that fails before it returns anything when any price or coordinate text
    is not a number, by the same rule as ``raw_parse_failures``."""
    raw = _raw(spark, folder)
    failing = S.parse_failures(raw).first()
    if failing:
        raise ValueError(f"not a number: {failing.asDict()}")
    return S.stage(raw)


def price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with the E10 plausibility flag, published as the view ``price_audit``."""
    return publish_view(S.audit(_staged(spark, folder)), "price_audit")


def raw_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with unreadable numbers, written to a quarantine table."""
    failures = S.parse_failures(_raw(spark, folder))
    return replace_table(failures, new_table_folder(spark, "raw_parse_failures", "quarantine"))


def raw_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with text longer than the raw table's declared lengths."""
    return S.length_violations(_raw(spark, folder))


def suspicious_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All, flagged and E10-less audited rows per day and retailer."""
    return M.suspicious_price_summary(S.audit(_staged(spark, folder)))


# --- raw table reports ------------------------------------------------------------


def raw_load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load (retailer, day, load time) with row, site and NULL-site counts and its load number."""
    return R.load_inventory(_raw(spark, folder))


def raw_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows repeated with identical values in all 13 columns, with their number of copies."""
    return R.exact_duplicates(_raw(spark, folder))


def raw_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without exact repeats, written partitioned by day to a fresh table."""
    return deduplicate_raw(_raw(spark, folder), new_table_folder(spark, "raw_deduplicated", "raw"))


def archive_old_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Moves rows more than 30 days old from a copy of the raw table to its long-term table; returns that."""
    tables = DayTables(spark, new_table_folder(spark, "archive_old_raw"))
    tables.add(RAW_ROWS, conform_raw(_raw(spark, folder)), "extracted_date")
    tables.publish()
    archive_old(tables)
    return tables.read(LONG_TERM, RAW_SCHEMA)


def duplicate_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stations delivered more than once for one retailer and day, with row and load counts."""
    return R.duplicate_loads(_raw(spark, folder))


def late_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that arrived after their snapshot day, with the delay in days and their row count."""
    return R.late_loads(_raw(spark, folder))


def site_ids_across_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Site ids delivered by two or more retailers, with the retailers and the span of days."""
    return R.site_ids_across_brands(_raw(spark, folder))


def brand_station_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stations per day and retailer (HyperLogLog), for monitoring."""
    return R.approximate_station_counts(_staged(spark, folder))


def _daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The kept prices and retailer per site and day.  Attributes decide ties only
    among rows equal in all of these columns, so they are not read."""
    staged = _staged(spark, folder)
    return H.latest_snapshot(staged.select("site_id", "retailer_brand", "extraction_date", "loaded_at_utc", *H.STAGED_PRICES))


# --- averages ---------------------------------------------------------------------


def daily_brand_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Daily averages per retailer over every staged row; the report table is replaced."""
    report = M.daily_brand_averages(_staged(spark, folder), ordered=False)
    stored = replace_table(report, new_table_folder(spark, "daily_brand_averages", "report"))
    return M.order_report(stored)


def daily_brand_averages_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily averages counting each site once per day (its last loaded row)."""
    return M.daily_brand_averages(_daily_prices(spark, folder))


def stale_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Current prices that have stood for more than two weeks, with their retailer."""
    staged = _staged(spark, folder)
    latest = H.greatest_day(staged)
    return H.stale_prices(H.open_rows(H.price_history(staged, as_of=latest, null_safe=True)), station_dimension(staged), latest, STALE_AFTER_DAYS)


def station_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a station's attributes between consecutive loads."""
    return attribute_changes(_staged(spark, folder))


def brand_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, highest and median E10 and B7 price per day and retailer."""
    return M.brand_price_spread(_daily_prices(spark, folder))


# --- stations -----------------------------------------------------------------------


def station_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension keyed by site id, written in full."""
    dim = station_dimension(_staged(spark, folder))
    return replace_table(dim, new_table_folder(spark, "station_dimension", "stations"))


def station_dimension_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension keyed by retailer and site id."""
    return station_dimension(_staged(spark, folder), keys=("retailer_brand", "site_id"))


# --- snapshots, flags and history ---------------------------------------------------------


def latest_snapshot_per_site_day(spark: SparkSession, folder: str) -> DataFrame:
    """The last loaded staged row per site id and snapshot day."""
    return H.latest_snapshot(_staged(spark, folder)).select(*STAGED_COLUMNS)


def price_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day: previous prices, period-start flags and running period numbers under both NULL rules."""
    flags = H.change_flags(H.latest_prices(_staged(spark, folder)))
    return flags.select(
        "site_id",
        "extraction_date",
        *H.STAGED_PRICES,
        *H.PREVIOUS,
        F.col("is_new_period").cast("int"),
        F.col("period_id").cast("bigint"),
        F.col("is_new_period_null_safe").cast("int"),
        F.col("period_id_null_safe").cast("bigint"),
    )


def brand_price_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and retailer: observed sites, sites whose prices changed and sites seen first."""
    prices = _daily_prices(spark, folder)
    flags = H.change_flags(prices.select("site_id", "retailer_brand", "extraction_date", *H.STAGED_PRICES))
    return M.brand_price_change_counts(flags)


def _history(spark: SparkSession, folder: str, null_safe: bool = False) -> DataFrame:
    return H.price_history(_staged(spark, folder), null_safe=null_safe)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The price history (default NULL rule), written in full."""
    return replace_table(_history(spark, folder), new_table_folder(spark, "price_history", "history"))


def price_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The price history where a price appearing or disappearing also starts a period."""
    return _history(spark, folder, null_safe=True)


def price_history_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """The price history keyed by retailer and site id."""
    return H.price_history(_staged(spark, folder), keys=("retailer_brand", "site_id"))


def price_history_as_of(spark: SparkSession, folder: str, day: dt.date = HISTORY_AS_OF_DAY) -> DataFrame:
    """The history a full rebuild would have produced on ``day`` from the rows loaded by then."""
    cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    staged = _staged(spark, folder).where(
        (F.col("loaded_at_utc") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")) & (F.col("extraction_date") <= F.lit(day))
    )
    return H.price_history(staged, as_of=day)


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Open periods of the history; the current-price table is replaced in full."""
    history = _history(spark, folder)
    return replace_table(H.open_rows(history), new_table_folder(spark, "current_prices", "current"))


def current_prices_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Open periods of the null-safe history (at most one per site)."""
    return H.open_rows(_history(spark, folder, null_safe=True))


def prices_on_date(spark: SparkSession, folder: str, day: dt.date = PRICES_ON_DAY) -> DataFrame:
    """History rows valid on one day."""
    return H.valid_on(_history(spark, folder), day)


def history_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of periods of one site whose covered days intersect."""
    staged = _staged(spark, folder)
    as_of = H.greatest_day(staged)
    return H.overlaps(H.price_history(staged, as_of=as_of), as_of)


def current_prices_with_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Current prices joined to the station attributes."""
    staged = _staged(spark, folder)
    current = H.open_rows(H.price_history(staged))
    return M.current_with_stations(current, station_dimension(staged))


def cheapest_current_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five cheapest plausible current E10 prices per retailer."""
    return M.cheapest_stations(current_prices_with_stations(spark, folder))


def cheapest_station_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the cheapest other one within 10 km by current E10 price, and the saving there."""
    return cheapest_nearby(current_prices_with_stations(spark, folder))


def stations_without_current_price(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with no current price, with the last day they were seen."""
    staged = _staged(spark, folder)
    current = H.open_rows(H.price_history(staged))
    return M.stations_without_current(station_dimension(staged), current, last_seen_days(staged))


def publish_checked_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's newest prices that pass the checks; failing snapshots go to a quarantine."""
    raw = _raw(spark, folder)
    tables = PartedTables(spark, new_table_folder(spark, "publish_checked_prices"), parts_for(raw))
    publish_prices(_daily_prices(spark, folder), tables)
    return tables.read(PUBLISHED, PUBLISHED_SCHEMA)


# --- quality ------------------------------------------------------------------------------


def _checked_tables(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Writes the station dimension and the history the checks run on, and
    returns them as stored, so that each check scans a table instead of
    recomputing it."""
    staged = _staged(spark, folder)
    stations = replace_table(station_dimension(staged), new_table_folder(spark, job, "stations"))
    history = replace_table(H.price_history(staged), new_table_folder(spark, job, "history"))
    return stations, history


def quality_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """The declared checks over the station dimension and the history, one row per check."""
    stations, history = _checked_tables(spark, folder, "quality_check_report")
    return quality_report(spark, stations, history)


def quality_check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation behind the declared checks."""
    stations, history = _checked_tables(spark, folder, "quality_check_violations")
    return quality_violations(stations, history)

