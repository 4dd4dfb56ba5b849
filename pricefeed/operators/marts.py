"""Staging and the marts built on it.

Staging keeps usable observations with an effective price. The marts are
price comparison (each vendor's latest price per product and its premium
over the cheapest), vendor position, the daily price trend and the drift
feed. Every aggregate combines map-side before its shuffle, so a hot vendor
or product does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import MONEY_TYPE, cents, rounded_ratio
from pricefeed.session import shared_dir

PREMIUM_TYPE = "decimal(11,2)"
SHARE_TYPE = "decimal(4,3)"
# Floor of the trend's load-time high-water mark when the trend is empty.
EMPTY_MARK = "1900-01-01 00:00:00"

STAGING_COLUMNS = [
    "id", "batch_id", "seq", "vendor", "product_name", "price_rand", "discounted_price_rand",
    "original_price_rand", "effective_price_rand", "schema_drift_fields", "observed_at", "ingested_at",
]
COMPARISON_COLUMNS = [
    "product_name", "vendor", "effective_price_rand", "cheapest_price_rand",
    "premium_over_cheapest_rand", "observed_at",
]
TREND_COLUMNS = [
    "trend_key", "price_date", "vendor", "observation_count", "avg_effective_price_rand",
    "min_effective_price_rand", "max_effective_price_rand", "last_ingested_at",
]


def staging_prices(silver: DataFrame) -> DataFrame:
    """Rows with a product name and a base price, plus the effective price.

    The effective price is the discounted price when there is one, even if
    it is higher, else the base price. ``extras`` is dropped.
    """
    usable = silver.where(F.col("product_name").isNotNull() & F.col("price_rand").isNotNull())
    if "id" not in silver.columns:
        # Silver written by the ingest jobs is keyed by (batch_id, seq) alone.
        usable = usable.withColumn("id", F.lit(None).cast("bigint"))
    return usable.select(
        "id", "batch_id", "seq", "vendor", "product_name", "price_rand", "discounted_price_rand",
        "original_price_rand",
        F.coalesce("discounted_price_rand", "price_rand").cast(MONEY_TYPE).alias("effective_price_rand"),
        "schema_drift_fields", "observed_at", "ingested_at",
    )


def latest_per_key(staging: DataFrame, keys=("product_name", "vendor")) -> DataFrame:
    """Each key's latest row: greatest ``observed_at``, then last arrival.

    An aggregate with ``max_by`` rather than a window, so each task keeps
    one candidate per key before the shuffle.
    """
    order = F.struct(
        F.col("observed_at"), F.col("batch_id"), F.col("seq"), F.col("id")
    )
    payload = F.struct(
        "id", "price_rand", "discounted_price_rand", "effective_price_rand", "observed_at", "batch_id", "seq",
    )
    return staging.groupBy(*keys).agg(F.max_by(payload, order).alias("r")).select(
        *keys, "r.id", "r.price_rand", "r.discounted_price_rand", "r.effective_price_rand", "r.observed_at",
    )


def price_comparison(latest: DataFrame) -> DataFrame:
    """Latest effective price per product and vendor, with the premium over the cheapest.

    The window holds one row per vendor of a product, so its size is bounded
    by the number of vendors, not by the data.
    """
    by_product = Window.partitionBy("product_name")
    cheapest = F.min("effective_price_rand").over(by_product)
    return latest.select(
        "product_name", "vendor", "effective_price_rand",
        cheapest.alias("cheapest_price_rand"),
        (F.col("effective_price_rand") - cheapest).cast(PREMIUM_TYPE).alias("premium_over_cheapest_rand"),
        "observed_at",
    )


def vendor_premium_stats(comparison: DataFrame) -> DataFrame:
    """Per vendor: products listed, cheapest wins, average and largest premium."""
    stats = comparison.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("products_listed"),
        F.count_if(F.col("premium_over_cheapest_rand") == 0).alias("times_as_cheapest"),
        F.sum(cents(F.col("premium_over_cheapest_rand"))).alias("_premium_cents"),
        F.count("premium_over_cheapest_rand").alias("_premiums"),
        F.max("premium_over_cheapest_rand").alias("max_premium_over_cheapest_rand"),
    )
    return stats.select(
        "vendor", "products_listed", "times_as_cheapest",
        (rounded_ratio(F.col("_premium_cents"), F.col("_premiums"), 0, "decimal(38,0)") / 100)
        .cast(PREMIUM_TYPE).alias("avg_premium_over_cheapest_rand"),
        F.col("max_premium_over_cheapest_rand").cast(PREMIUM_TYPE).alias("max_premium_over_cheapest_rand"),
    )


def discount_coverage(latest: DataFrame) -> DataFrame:
    """Per vendor: latest rows with a discounted price, all latest rows, and the share."""
    counts = latest.groupBy("vendor").agg(
        F.count_if(F.col("discounted_price_rand").isNotNull()).alias("products_discounted"),
        F.count(F.lit(1)).alias("products_with_latest_observation"),
    )
    return counts.withColumn(
        "discounted_share",
        rounded_ratio(F.col("products_discounted"), F.col("products_with_latest_observation"), 3, SHARE_TYPE),
    )


def vendor_position(comparison: DataFrame, latest: DataFrame) -> DataFrame:
    """Vendor leaderboard: wins, win share, premiums and discount coverage.

    The win share divides by the total wins of all vendors; that total is a
    window over one row per vendor.
    """
    stats = vendor_premium_stats(comparison)
    cover = discount_coverage(latest)
    total_wins = F.sum("times_as_cheapest").over(Window.partitionBy())
    joined = stats.join(cover, "vendor", "left")
    return joined.select(
        "vendor", "products_listed", "times_as_cheapest",
        rounded_ratio(F.col("times_as_cheapest"), total_wins, 3, SHARE_TYPE).alias("cheapest_win_share"),
        "avg_premium_over_cheapest_rand", "max_premium_over_cheapest_rand",
        F.coalesce("products_discounted", F.lit(0)).cast("bigint").alias("products_discounted"),
        F.coalesce("discounted_share", F.lit(0).cast(SHARE_TYPE)).alias("discounted_share"),
    )


def vendor_position_ordered(position: DataFrame) -> DataFrame:
    """Presentation order: most wins first, then the smaller average premium, then vendor."""
    return position.orderBy(
        F.desc("times_as_cheapest"), F.asc("avg_premium_over_cheapest_rand"), F.asc("vendor")
    )


def comparison_ordered(comparison: DataFrame) -> DataFrame:
    """Presentation order: product, cheapest first, vendor."""
    return comparison.orderBy("product_name", "effective_price_rand", "vendor")


def price_trend(staging: DataFrame) -> DataFrame:
    """Daily statistics per vendor and UTC day over all staging rows.

    The mean is the exact ratio of the sum in cents to the count, rounded
    once half away from zero.
    """
    daily = staging.groupBy("vendor", F.to_date("observed_at").alias("price_date")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.sum(cents(F.col("effective_price_rand"))).alias("_cents"),
        F.min("effective_price_rand").alias("min_effective_price_rand"),
        F.max("effective_price_rand").alias("max_effective_price_rand"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return daily.select(
        F.concat(F.col("vendor"), F.lit("|"), F.date_format("price_date", "yyyy-MM-dd")).alias("trend_key"),
        "price_date", "vendor", "observation_count",
        (rounded_ratio(F.col("_cents"), F.col("observation_count"), 0, "decimal(38,0)") / 100)
        .cast(MONEY_TYPE).alias("avg_effective_price_rand"),
        F.col("min_effective_price_rand").cast(MONEY_TYPE).alias("min_effective_price_rand"),
        F.col("max_effective_price_rand").cast(MONEY_TYPE).alias("max_effective_price_rand"),
        "last_ingested_at",
    )


def drift_feed(drift_log: DataFrame) -> DataFrame:
    """Every logged drift event with its 1-based rank, newest first.

    Ties on ``detected_at`` are broken by batch, position in the batch and id
    (all descending), so the rank is unique.
    """
    ranked = global_rank(
        drift_log.select("id", "vendor", "field", "kind", "old_type", "new_type", "detected_at", "batch_id", "seq"),
        [F.desc("detected_at"), F.desc("batch_id"), F.desc("seq"), F.desc("id")],
    )
    return ranked.select("id", "vendor", "field", "kind", "old_type", "new_type", "detected_at", "position")


def global_rank(df: DataFrame, order, name: str = "position") -> DataFrame:
    """1-based rank of every row in a total order, spread over all tasks.

    A global sort range-partitions the rows; each row's index inside its
    sorted partition comes from ``monotonically_increasing_id`` (which counts
    up by one within a partition), and the offset of earlier partitions from
    a per-partition count. Only that count, one row per partition, meets in
    one place. The sorted rows are kept in the checkpoint folder, so that both
    uses see the same partitions.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.sort(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint()
    local = sorted_df.withColumn("_idx", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
        .drop("_part", "_mono", "_idx", "_off")
    )
