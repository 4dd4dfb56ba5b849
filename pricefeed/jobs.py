"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding ``feed_records``,
``vendor_field_map``, ``product_price`` and ``schema_drift_log`` (Parquet),
and returns a DataFrame. Parameters default to the values a daily run uses;
pass others as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.operators import analytics as an
from pricefeed.operators import audits as au
from pricefeed.operators import drift as drift_ops
from pricefeed.operators import field_mapping as fm
from pricefeed.operators import harmonize as harm
from pricefeed.operators import marts
from pricefeed.operators import payload as pl
from pricefeed.operators import price_history as ph
from pricefeed.operators import quality as q
from pricefeed.plans import build, daily, maintenance
from pricefeed.plans import ingest as ing
from pricefeed.session import materialize, new_run_dir
from pricefeed.sources import bronze, sinks
from pricefeed.sources import tables as tb

# Load time stamped on silver rows written by the ingest jobs.
DEFAULT_LOAD_TIME = "2026-07-15 00:00:00"


# ---------------------------------------------------------------- landed records

def _parsed(spark: SparkSession, folder: str, shared: bool = False, json_texts: bool = True) -> DataFrame:
    """De-duplicated, parsed and triaged records.

    ``shared``: the caller reads the parsed records in more than one branch
    (drift and mapping), so they are parsed once into the checkpoint folder
    instead of once per branch. ``json_texts``: the caller needs fields as JSON text.
    """
    parsed = ing.prepare_records(tb.feed_records(spark, folder), json_texts)
    return materialize(parsed) if shared else parsed


def bronze_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed record, with how many landed copies it had."""
    return pl.dedupe_records(tb.feed_records(spark, folder)).select(
        "batch_id", "seq", "vendor", "dt", "scraped_at", "raw_payload", "copies"
    )


def unwrap_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of every usable payload with position, JSON text and type."""
    return pl.unwrap_payload(_parsed(spark, folder))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that are not one JSON object, with the reason."""
    return pl.payload_rejects(_parsed(spark, folder))


def field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, field and type label: how many records and which batches."""
    obs = pl.field_observations(_parsed(spark, folder, json_texts=False))
    return obs.groupBy("vendor", "field", "type_label").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


# ---------------------------------------------------------------- drift

def drift_events(spark: SparkSession, folder: str) -> DataFrame:
    """Drift events of the landed records, starting from an empty registry."""
    return ing.drift_resume(_parsed(spark, folder, json_texts=False)).select(*drift_ops.EVENT_COLUMNS)


def drift_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Drift events of the landed records, continuing from the logged registry."""
    log = tb.schema_drift_log(spark, folder)
    return ing.drift_resume(_parsed(spark, folder, json_texts=False), log).select(*drift_ops.EVENT_COLUMNS)


def drift_record_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable record, the fields that drifted on it, in payload order."""
    parsed = _parsed(spark, folder, shared=True)
    events = ing.drift_resume(parsed, tb.schema_drift_log(spark, folder))
    rows = drift_ops.attach_flags(pl.usable(parsed).select("batch_id", "seq", "vendor"),
                                  drift_ops.record_flags(events), "drift_fields")
    return rows.withColumn("drift_count", F.size("drift_fields"))


def registry_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current known type of every vendor field, from the drift log."""
    return drift_ops.registry_snapshot(tb.schema_drift_log(spark, folder))


def registry_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """The drift registry as it stood at ``as_of``."""
    return drift_ops.registry_as_of(tb.schema_drift_log(spark, folder), as_of)


def drift_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged drift per vendor and kind: events, distinct fields, first and last detection."""
    return tb.schema_drift_log(spark, folder).groupBy("vendor", "kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("field").alias("fields"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
    )


def drift_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged drift event, ranked newest first, published as a table."""
    return _published(spark, "gold_schema_drift_summary", marts.drift_feed(tb.schema_drift_log(spark, folder)))


# ---------------------------------------------------------------- harmonization

def _mapped(spark: SparkSession, folder: str, json_texts: bool = True) -> DataFrame:
    return harm.with_field_map(pl.usable(_parsed(spark, folder, json_texts=json_texts)), tb.vendor_field_map(spark, folder))


def map_vendor_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable record and canonical field: the raw field that feeds it."""
    return harm.map_vendor_fields(_mapped(spark, folder))


def extras_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable record: the unmapped fields as a JSON object, and how many."""
    mapped = _mapped(spark, folder)
    cols = harm.extras_columns(F.col("fields"), F.col("fmap"))
    return mapped.select("batch_id", "seq", "vendor", cols["captured_extras"].alias("extras"),
                         cols["unmapped_count"].alias("unmapped_count"))


def extras_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable record: extras with the loyalty percentage folded in."""
    mapped = _mapped(spark, folder)
    cols = harm.extras_columns(F.col("fields"), F.col("fmap"))
    return mapped.select("batch_id", "seq", "vendor", cols["extras"].alias("extras"))


def normalize_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every present price-like field of every usable record, parsed to cents."""
    return harm.price_field_values(_mapped(spark, folder, json_texts=False))


def _ingest(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> ing.IngestResult:
    return ing.ingest(
        _parsed(spark, folder, shared=True), tb.vendor_field_map(spark, folder), tb.schema_drift_log(spark, folder),
        load_time,
    )


def harmonize_feeds(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every usable record as one canonical row, limits not yet applied."""
    return _ingest(spark, folder, load_time).harmonized.select(*tb.SILVER_COLUMNS)


def conform_rejects(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Harmonized rows that break the silver limits, with the first reason."""
    return _ingest(spark, folder, load_time).conform_rejects


# ---------------------------------------------------------------- marts

def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return marts.staging_prices(tb.product_price(spark, folder))


def staging_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Usable price observations with the effective price."""
    return _staging(spark, folder)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's latest observation of each product."""
    return marts.latest_per_key(_staging(spark, folder))


def _published(spark: SparkSession, name: str, df: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Write a mart as a table in a fresh folder (whole, or by day) and read it back."""
    path = f"{new_run_dir(spark, name)}/{name}"
    if partition_col is None:
        sinks.overwrite_table(df, path)
    else:
        sinks.replace_partitions(df, path, partition_col, clustered=True)
    return spark.read.parquet(path).select(*df.columns)


def price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Latest price per product and vendor with the premium over the cheapest, published as a table."""
    comparison = marts.price_comparison(marts.latest_per_key(_staging(spark, folder)))
    return _published(spark, "gold_price_comparison", marts.comparison_ordered(comparison))


def vendor_premium_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: listed products, cheapest wins, average and largest premium."""
    latest = marts.latest_per_key(_staging(spark, folder))
    return marts.vendor_premium_stats(marts.price_comparison(latest))


def discount_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: how many latest prices carry a discount, and the share."""
    return marts.discount_coverage(marts.latest_per_key(_staging(spark, folder)))


def vendor_position(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor leaderboard by wins, premiums and discount coverage, published as a table."""
    latest = materialize(marts.latest_per_key(_staging(spark, folder)))
    position = marts.vendor_position(marts.price_comparison(latest), latest)
    return _published(spark, "gold_vendor_position", marts.vendor_position_ordered(position))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price statistics per vendor, published as a table partitioned by day."""
    return _published(spark, "gold_price_trend", marts.price_trend(_staging(spark, folder)), "price_date")


# ---------------------------------------------------------------- analytics

def cheapest_vendor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day, the vendors at that day's lowest price."""
    return an.cheapest_vendor_daily(_staging(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a vendor's price of a product changed from its previous observed day."""
    return an.price_change_events(_staging(spark, folder))


def stale_latest_prices(
    spark: SparkSession, folder: str, as_of: str = "2026-05-01 00:00:00", max_age_days: int = 30
) -> DataFrame:
    """Latest prices older than ``max_age_days`` at ``as_of``."""
    return an.stale_latest_prices(marts.latest_per_key(_staging(spark, folder)), as_of, max_age_days)


def price_comparison_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-31 00:00:00") -> DataFrame:
    """The price comparison from observations up to ``as_of``."""
    return an.price_comparison_as_of(_staging(spark, folder), as_of)


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that differ only in case, spacing or Unicode form."""
    return an.product_name_variants(_staging(spark, folder))


def trend_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile price per vendor and day."""
    return an.trend_price_quantiles(_staging(spark, folder))


def approx_product_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per vendor, estimated with a sketch."""
    return an.approx_product_coverage(_staging(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most observed products."""
    return an.approx_top_products(_staging(spark, folder))


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows missing a product name or base price."""
    return q.check_not_null(tb.product_price(spark, folder), ["product_name", "price_rand"], "id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated silver ids, and vendors repeated in the field map."""
    return q.check_unique(tb.product_price(spark, folder), "id", tb.PRODUCT_PRICE).unionByName(
        q.check_unique(tb.vendor_field_map(spark, folder), "vendor", tb.VENDOR_FIELD_MAP)
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vendors without a field map, and unknown drift kinds."""
    vendors = tb.vendor_field_map(spark, folder).select("vendor")
    return q.check_accepted_values(tb.product_price(spark, folder), "vendor", vendors, tb.PRODUCT_PRICE).unionByName(
        q.check_accepted_values(tb.schema_drift_log(spark, folder), "kind", list(drift_ops.DRIFT_KINDS),
                                tb.SCHEMA_DRIFT_LOG)
    )


def check_drift_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Drift log rows missing the types their kind requires."""
    return tb.schema_drift_log(spark, folder).where(q.drift_incomplete()).select("id", "vendor", "field", "kind")


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All checks of staging and the marts, per table and check."""
    models = build.build_models(tb.product_price(spark, folder), tb.schema_drift_log(spark, folder),
                                materialized=True)
    return build.quality_report(models, tb.vendor_field_map(spark, folder).select("vendor"))


def source_freshness(
    spark: SparkSession,
    folder: str,
    as_of=("2026-05-01 12:00:00", "2026-05-02 12:00:00", "2026-05-03 12:00:00"),
) -> DataFrame:
    """Freshness of silver for each ``as_of``."""
    return au.source_freshness(tb.product_price(spark, folder), as_of)


# ---------------------------------------------------------------- audits

def landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing run, vendor and day: rows, records, blanks, rejects, usable."""
    return au.landing_counts(_parsed(spark, folder))


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Landing runs that delivered older days after newer ones were loaded."""
    return au.late_batches(_parsed(spark, folder))


def batch_audit(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """One audit row per landing run."""
    parsed = _parsed(spark, folder, shared=True)
    result = ing.ingest(parsed, tb.vendor_field_map(spark, folder), tb.schema_drift_log(spark, folder), load_time)
    return au.batch_audit(parsed, result.harmonized, result.events)


def unknown_vendor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors that send records but have no field mapping."""
    return au.unknown_vendor_records(_parsed(spark, folder), tb.vendor_field_map(spark, folder))


def unmapped_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped fields per vendor: how often, which types, likely near misses."""
    return au.unmapped_field_profile(_mapped(spark, folder))


def price_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and price field, how often a present value fails to parse."""
    return au.price_parse_failures(harm.price_field_values(_mapped(spark, folder, json_texts=False)))


def vendor_drift_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Drift per vendor and logical day on the landed records."""
    parsed = _parsed(spark, folder, shared=True)
    events = ing.drift_resume(parsed, tb.schema_drift_log(spark, folder))
    return au.vendor_drift_timeline(events, parsed)


def silver_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Observations loaded more than once into silver."""
    return au.silver_duplicate_audit(tb.product_price(spark, folder))


# ---------------------------------------------------------------- jobs that write

def _warehouse(spark: SparkSession, name: str) -> daily.Warehouse:
    return daily.Warehouse(new_run_dir(spark, name))


def _landed_warehouse(spark: SparkSession, folder: str, name: str) -> daily.Warehouse:
    wh = _warehouse(spark, name)
    bronze.land_bronze(tb.feed_records(spark, folder), wh.bronze)
    return wh


def bronze_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row wrapped with its vendor and fetch time."""
    return bronze.bronze_envelope(tb.feed_records(spark, folder))


def land_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed as JSON Lines by vendor and day, then read the landing back."""
    wh = _landed_warehouse(spark, folder, "land")
    return daily.landed_records(spark, wh).select("vendor", "dt", "batch_id", "seq", "scraped_at", "raw_payload")


def read_bronze_partition(
    spark: SparkSession, folder: str, vendor: str = "kestrel_market", dt: str = "2026-06-01"
) -> DataFrame:
    """Landed records of one vendor and day."""
    wh = _landed_warehouse(spark, folder, "partition")
    return bronze.read_bronze_partition(spark, wh.bronze, vendor, dt)


def bronze_union_scan(
    spark: SparkSession, folder: str, start: str = "2026-05-01", end: str = "2026-05-07"
) -> DataFrame:
    """Landed records of all vendors over a day range, pruned by partition."""
    wh = _landed_warehouse(spark, folder, "scan")
    return bronze.scan_bronze(spark, wh.bronze, None, start, end).select(
        "vendor", "dt", "batch_id", "seq", "raw_payload"
    )


def first_batch_of_day(feed: DataFrame, day: str) -> int:
    """Smallest landing run that delivered logical day ``day``."""
    return feed.where(F.col("dt") == F.lit(day).cast("date")).agg(F.min("batch_id")).first()[0]


def run_day(
    spark: SparkSession, folder: str, day: str = "2026-06-01", load_time: str = DEFAULT_LOAD_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Process the first landing run of ``day`` end to end; returns its silver rows.

    ``warehouse`` names a warehouse whose bronze folder already holds the
    landed feed; without it the feed is landed into a fresh one first.
    """
    feed = tb.feed_records(spark, folder)
    batch = first_batch_of_day(feed, day)
    wh = daily.Warehouse(warehouse) if warehouse else _landed_warehouse(spark, folder, "run-day")
    daily.run_day(spark, wh, batch, tb.vendor_field_map(spark, folder), tb.schema_drift_log(spark, folder),
                  load_time)
    return daily.read_silver(spark, wh).where(F.col("batch_id") == F.lit(batch))


def backfill_range(
    spark: SparkSession, folder: str, start: str = "2026-05-01", end: str = "2026-05-31",
    load_time: str = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Reprocess a range of logical days in one job; returns the range's silver rows."""
    wh = _landed_warehouse(spark, folder, "backfill")
    daily.backfill_range(spark, wh, start, end, tb.vendor_field_map(spark, folder),
                         tb.schema_drift_log(spark, folder), load_time)
    return daily.read_silver(spark, wh)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish staging and the marts; rows per model."""
    root = new_run_dir(spark, "marts")
    build.build_marts(
        spark, tb.product_price(spark, folder), tb.schema_drift_log(spark, folder), root,
        tb.vendor_field_map(spark, folder).select("vendor"),
    )
    return build.row_counts(spark, root)


def silver_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver into a warehouse, remove doubled loads in place, read it back."""
    wh = _warehouse(spark, "dedupe")
    sinks.append_batches(tb.product_price(spark, folder), wh.silver)
    maintenance.rewrite_silver_deduped(spark, wh.silver)
    return spark.read.parquet(wh.silver).select(*tb.product_price(spark, folder).columns)


def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day, the spread between the vendors' prices."""
    return an.price_dispersion(_staging(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per vendor, logical day and reason, the landed records kept out of silver."""
    parsed = _parsed(spark, folder, shared=True)
    result = ing.ingest(parsed, tb.vendor_field_map(spark, folder), tb.schema_drift_log(spark, folder), load_time)
    return au.quarantine_summary(parsed, result.harmonized)


def was_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, how many advertised original prices were ever charged before."""
    return ph.was_price_audit(marts.staging_prices(au.silver_dedupe(tb.product_price(spark, folder))))


def vendor_basket_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost of a fixed basket per vendor, and how it compares with all vendors."""
    return ph.vendor_basket_index(_staging(spark, folder))


def misread_prices(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Newly landed prices ten times above or below what their product usually costs."""
    mapped = materialize(_mapped(spark, folder))
    rows = harm.with_reject_reason(harm.harmonize(mapped)).where("reject_reason is null")
    rows = rows.select(*[c for c in tb.SILVER_COLUMNS if c in rows.columns], ing.event_time("dt").alias("observed_at")).withColumns(
        {"ingested_at": F.lit(load_time).cast("timestamp"), "schema_drift_fields": F.array().cast("array<string>")})
    return ph.misread_prices(materialize(marts.staging_prices(rows)), harm.map_vendor_fields(mapped))


def drift_rename_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of redesigned feeds that may be new names of fields that disappeared."""
    return fm.rename_candidates(ing.prepare_records(tb.read_table(spark, folder, tb.REDESIGNED_FEEDS)))


def propose_field_map(spark: SparkSession, folder: str) -> DataFrame:
    """Field mappings for vendors that have none, after how other vendors map the same names."""
    feeds = [_parsed(spark, folder), ing.prepare_records(tb.read_table(spark, folder, tb.REDESIGNED_FEEDS))]
    return fm.proposed_field_map(feeds[0].unionByName(feeds[1]), tb.vendor_field_map(spark, folder))
