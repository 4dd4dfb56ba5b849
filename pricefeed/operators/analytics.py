"""Price analytics beyond the marts: daily winners, price changes, staleness,
name variants, quantiles and product counts.

All of them start from staging rows. Aggregates reduce to one row per
product, vendor and day before any window runs, so every window partition is
bounded by the number of vendors or calendar days, not by row volume.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import StringType
from pyspark.sql import functions as F

from pricefeed.functions.prices import MONEY_TYPE
from pricefeed.operators.marts import PREMIUM_TYPE, latest_per_key, price_comparison

# Rank accuracy of the daily quantile sketch: error at most n / 10,000 ranks.
QUANTILE_ACCURACY = 10_000


def with_price_date(staging: DataFrame) -> DataFrame:
    return staging.withColumn("price_date", F.to_date("observed_at"))


def cheapest_vendor_daily(staging: DataFrame) -> DataFrame:
    """Per product and UTC day: every vendor at that day's lowest effective price."""
    per_vendor = with_price_date(staging).groupBy("product_name", "price_date", "vendor").agg(
        F.min("effective_price_rand").alias("vendor_min")
    )
    day = Window.partitionBy("product_name", "price_date")
    ranked = per_vendor.select(
        "*",
        F.min("vendor_min").over(day).alias("cheapest_price_rand"),
        F.count(F.lit(1)).over(day).alias("vendors_quoting"),
    )
    return ranked.where(F.col("vendor_min") == F.col("cheapest_price_rand")).select(
        "product_name", "price_date", "vendor",
        F.col("cheapest_price_rand").cast(MONEY_TYPE).alias("cheapest_price_rand"),
        F.col("vendors_quoting").cast("bigint").alias("vendors_quoting"),
    )


def price_change_events(staging: DataFrame) -> DataFrame:
    """Days on which a vendor's price of a product differs from its previous observed day.

    The day price is that of the day's last arrival.
    """
    daily = with_price_date(staging).groupBy("product_name", "vendor", "price_date").agg(
        F.max_by("effective_price_rand", F.struct("batch_id", "seq", "id")).alias("price")
    )
    w = Window.partitionBy("product_name", "vendor").orderBy("price_date")
    linked = daily.select(
        "*",
        F.lag("price_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("previous_price"),
    )
    return linked.where(
        F.col("previous_date").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))
    ).select(
        "product_name", "vendor", "price_date", "previous_date",
        F.col("previous_price").cast(MONEY_TYPE).alias("previous_price"),
        F.col("price").cast(MONEY_TYPE).alias("price"),
        (F.col("price") - F.col("previous_price")).cast(PREMIUM_TYPE).alias("change"),
    )


def stale_latest_prices(latest: DataFrame, as_of, max_age_days: int) -> DataFrame:
    """Latest prices observed strictly more than ``max_age_days`` before ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    limit = as_of_ts - F.make_dt_interval(F.lit(max_age_days))
    age_seconds = F.unix_micros(as_of_ts) - F.unix_micros(F.col("observed_at"))
    return latest.where(F.col("observed_at") < limit).select(
        "product_name", "vendor", "observed_at", "effective_price_rand",
        F.floor(age_seconds / F.lit(86_400 * 1_000_000)).cast("int").alias("age_days"),
    )


def price_comparison_as_of(staging: DataFrame, as_of) -> DataFrame:
    """The price comparison from observations up to ``as_of`` (event time)."""
    past = staging.where(F.col("observed_at") <= F.lit(as_of).cast("timestamp"))
    return price_comparison(latest_per_key(past))


@F.pandas_udf(StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, whitespace runs to one space, ends trimmed."""
    def fold(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return names.map(fold)


def product_name_variants(staging: DataFrame) -> DataFrame:
    """Names that differ only in case, spacing or Unicode form.

    Names are folded once per distinct name (a catalogue-sized set), not
    once per row; the folding needs Unicode normalization, which runs as
    an Arrow-batched pandas function.
    """
    per_name_vendor = staging.groupBy("product_name", "vendor").agg(F.count(F.lit(1)).alias("n"))
    names = per_name_vendor.select("product_name").distinct().withColumn(
        "normalized_name", _fold_name(F.col("product_name"))
    )
    joined = per_name_vendor.join(names, "product_name")
    grouped = joined.groupBy("normalized_name").agg(
        F.count_distinct("product_name").alias("variants"),
        F.sum("n").alias("observations"),
        F.count_distinct("vendor").alias("vendors"),
    )
    return grouped.where(F.col("variants") >= 2)


def trend_price_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the effective price per vendor and day."""
    q = F.percentile_approx("effective_price_rand", [0.5, 0.9], accuracy)
    daily = with_price_date(staging).groupBy("vendor", "price_date").agg(
        F.count(F.lit(1)).alias("observation_count"), q.alias("_q")
    )
    return daily.select(
        "vendor", "price_date", "observation_count",
        F.col("_q")[0].cast(MONEY_TYPE).alias("p50_effective_price_rand"),
        F.col("_q")[1].cast(MONEY_TYPE).alias("p90_effective_price_rand"),
    )


def approx_product_coverage(staging: DataFrame) -> DataFrame:
    """Distinct products and rows per vendor.

    Counted exactly: rows are first reduced to one per vendor and product,
    before the shuffle too, so a large vendor costs no more than its catalogue.
    """
    per_product = staging.groupBy("vendor", "product_name").agg(F.count(F.lit(1)).alias("n"))
    return per_product.groupBy("vendor").agg(
        F.count("product_name").cast("double").alias("approx_products"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def approx_top_products(staging: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most observed product names over all vendors.

    Counts per name combine map-side (one row per name and task leaves each
    task), so the counts are exact at catalogue-sized shuffle cost; the top
    ``k`` is taken without a global sort of all names.
    """
    counts = staging.groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.desc("approx_count"), F.asc("product_name")).limit(k)
    w = Window.orderBy(F.desc("approx_count"), F.asc("product_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "approx_count")


def price_dispersion(staging: DataFrame) -> DataFrame:
    """Per product and UTC day: how far apart the vendors' prices are.

    Each vendor's day price is its lowest effective price that day; the
    spread is the highest minus the lowest vendor price, and the relative
    spread divides it by the lowest (null when the lowest is not positive).
    Reduced to one row per product, day and vendor before grouping by day.
    """
    per_vendor = with_price_date(staging).groupBy("product_name", "price_date", "vendor").agg(
        F.min("effective_price_rand").alias("p")
    )
    daily = per_vendor.groupBy("product_name", "price_date").agg(
        F.count(F.lit(1)).alias("vendors"),
        F.min("p").alias("low"),
        F.max("p").alias("high"),
    )
    return daily.select(
        "product_name", "price_date", "vendors",
        F.col("low").cast(MONEY_TYPE).alias("lowest_price_rand"),
        F.col("high").cast(MONEY_TYPE).alias("highest_price_rand"),
        (F.col("high") - F.col("low")).cast(PREMIUM_TYPE).alias("spread_rand"),
        F.when(F.col("low") > 0, ((F.col("high") - F.col("low")) / F.col("low")).cast("double"))
        .alias("relative_spread"),
    )
