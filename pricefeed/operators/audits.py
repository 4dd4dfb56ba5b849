"""Audits of landings, mappings and loads.

Counts per landing run, vendor and day; which fields go unmapped; how often
prices fail to parse; where drift happened; which loads doubled silver; and
whether silver is fresh. Each is one or two grouped aggregates that combine
map-side, so hot vendors or batches never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.json_fields import field_label
from pricefeed.operators.drift import NEW_FIELD, TYPE_CHANGE
from pricefeed.operators.payload import BLANK, MALFORMED, NOT_OBJECT, USABLE

FRESH_HOURS = 24
STALE_HOURS = 48


def landing_counts(parsed: DataFrame) -> DataFrame:
    """Per landing run, vendor and day: rows, records, blanks, rejects and usable records."""
    status = F.col("payload_status")
    return parsed.groupBy("batch_id", "vendor", "dt").agg(
        F.sum("copies").cast("bigint").alias("landed"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(status == BLANK).alias("blank"),
        F.count_if(status.isin(MALFORMED, NOT_OBJECT)).alias("rejected"),
        F.count_if(status == USABLE).alias("usable"),
    )


def batch_audit(parsed: DataFrame, harmonized: DataFrame, events: DataFrame) -> DataFrame:
    """One row per landing run: arrived, rejected by reason, accepted, drift events."""
    status = F.col("payload_status")
    records = parsed.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("landed"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(status == BLANK).alias("blank"),
        F.count_if(status == MALFORMED).alias("malformed"),
        F.count_if(status == NOT_OBJECT).alias("not_object"),
    )
    conform = harmonized.groupBy("batch_id").agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("conform_rejected")
    )
    drift = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("drift_events"))
    out = records.join(conform, "batch_id", "left").join(drift, "batch_id", "left")
    out = out.fillna(0, ["conform_rejected", "drift_events"])
    return out.select(
        "batch_id", "landed", "records", "blank", "malformed", "not_object",
        F.col("conform_rejected").cast("bigint").alias("conform_rejected"),
        (F.col("records") - F.col("blank") - F.col("malformed") - F.col("not_object") - F.col("conform_rejected"))
        .cast("bigint").alias("accepted"),
        F.col("drift_events").cast("bigint").alias("drift_events"),
    )


def late_batches(parsed: DataFrame) -> DataFrame:
    """Landing runs that delivered days older than a day an earlier run delivered.

    Reduces to one row per batch first; the running maximum is a window
    over batches (one row each), not over records.
    """
    per_batch = parsed.groupBy("batch_id").agg(
        F.min("dt").alias("batch_dt"), F.max("dt").alias("_max_dt"), F.count(F.lit(1)).alias("records")
    )
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    linked = per_batch.withColumn("prior_max_dt", F.max("_max_dt").over(earlier))
    return linked.where(F.col("batch_dt") < F.col("prior_max_dt")).select(
        "batch_id", "batch_dt", "prior_max_dt",
        F.datediff("prior_max_dt", "batch_dt").cast("int").alias("days_late"),
        "records",
    )


def unknown_vendor_records(parsed: DataFrame, field_map: DataFrame) -> DataFrame:
    """Vendors sending records without any field mapping."""
    unknown = parsed.join(field_map.select("vendor").distinct(), "vendor", "left_anti")
    per_vendor = unknown.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("payload_status") == USABLE).alias("usable"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    fields = (
        unknown.where(F.col("payload_status") == USABLE)
        .select("vendor", F.explode(F.transform("fields", lambda f: f["field"])).alias("field"))
        .groupBy("vendor").agg(F.count_distinct("field").alias("fields"))
    )
    return per_vendor.join(fields, "vendor", "left").select(
        "vendor", "records", "usable", "first_dt", "last_dt",
        F.coalesce("fields", F.lit(0)).cast("bigint").alias("fields"),
    )


def unmapped_field_profile(mapped: DataFrame) -> DataFrame:
    """Per vendor and unmapped field: records carrying it, share, type labels, near misses.

    ``near_mapped`` flags a field equal to one of the vendor's mapped raw
    fields after lower-casing both (a likely renamed or re-cased key).
    """
    usable_per_vendor = mapped.groupBy("vendor").agg(F.count(F.lit(1)).alias("_usable"))
    unmapped = mapped.select(
        "vendor",
        F.coalesce(F.map_keys("fmap"), F.array().cast("array<string>")).alias("_mapped"),
        F.explode(F.filter("fields", lambda f: ~F.coalesce(F.map_contains_key(F.col("fmap"), f["field"]), F.lit(False))))
        .alias("f"),
    )
    per_field = unmapped.groupBy("vendor", F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set(field_label(F.col("f")))).alias("type_labels"),
        F.max(F.exists("_mapped", lambda k: F.lower(k) == F.lower(F.col("f.field")))).alias("near_mapped"),
    )
    return per_field.join(usable_per_vendor, "vendor").select(
        "vendor", "field", "records",
        (F.col("records") / F.col("_usable")).cast("double").alias("share"),
        "type_labels", "near_mapped",
    )


def price_parse_failures(price_values: DataFrame) -> DataFrame:
    """Per vendor and price field: present values, explicit nulls, failures and their share."""
    return price_values.groupBy("vendor", "raw_field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("type_label") == "NoneType").alias("explicit_null"),
        F.count_if(F.col("price").isNull() & (F.col("type_label") != "NoneType")).alias("failed"),
    ).withColumn("failed_share", (F.col("failed") / F.col("present")).cast("double"))


def vendor_drift_timeline(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Drift per vendor and logical day: new fields, type changes, records flagged."""
    dated = events.join(parsed.select("batch_id", "seq", "dt"), ["batch_id", "seq"])
    return dated.groupBy("vendor", "dt").agg(
        F.count_if(F.col("kind") == NEW_FIELD).alias("new_fields"),
        F.count_if(F.col("kind") == TYPE_CHANGE).alias("type_changes"),
        F.count_distinct("batch_id", "seq").alias("records_flagged"),
    )


SILVER_CONTENT = [
    "vendor", "product_name", "price_rand", "discounted_price_rand", "original_price_rand",
    "extras", "schema_drift_fields", "observed_at",
]


def silver_duplicate_audit(silver: DataFrame) -> DataFrame:
    """Observations ``(batch_id, seq)`` loaded more than once, with how they differ."""
    content = F.struct(*SILVER_CONTENT)
    return (
        silver.groupBy("batch_id", "seq").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(content).alias("contents"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
        .withColumn("extra_ids", F.col("copies") - 1)
    )


def silver_dedupe(silver: DataFrame) -> DataFrame:
    """One row per ``(batch_id, seq)``: the first load (smallest load time, then id)."""
    cols = silver.columns
    keep = F.min_by(F.struct(*cols), F.struct("ingested_at", "id"))
    return silver.groupBy("batch_id", "seq").agg(keep.alias("r")).select("r.*").select(*cols)


def source_freshness(silver: DataFrame, as_of_values) -> DataFrame:
    """Freshness of silver by its latest load time, for each ``as_of``.

    Passes up to 24 hours, warns up to 48, errors beyond or when empty.
    """
    latest = silver.agg(F.max("ingested_at").alias("latest"))
    checks = F.inline(F.array(*[F.struct(F.lit(a).cast("timestamp").alias("as_of")) for a in as_of_values]))
    rows = latest.select(checks, "latest")
    age = (F.unix_micros(F.col("as_of")) - F.unix_micros(F.col("latest"))) / F.lit(3_600_000_000.0)
    return rows.select(
        "as_of", "latest", age.cast("double").alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), F.lit("error"))
        .when(F.col("age_hours") <= FRESH_HOURS, F.lit("pass"))
        .when(F.col("age_hours") <= STALE_HOURS, F.lit("warn"))
        .otherwise(F.lit("error")),
    )


def quarantine_summary(parsed: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Per vendor, logical day and reason: records held back from silver.

    Reasons are the payload triage (``malformed``, ``not_object``) and the
    silver limits (``vendor_too_long``, ``name_too_long``, ``price_overflow``).
    """
    bad_payload = parsed.where(F.col("payload_status").isin(MALFORMED, NOT_OBJECT)).select(
        "vendor", "dt", F.col("payload_status").alias("reason")
    )
    over_limits = harmonized.where(F.col("reject_reason").isNotNull()).select(
        "vendor", "dt", F.col("reject_reason").alias("reason")
    )
    return bad_payload.unionByName(over_limits).groupBy("vendor", "dt", "reason").agg(
        F.count(F.lit(1)).alias("records")
    )
