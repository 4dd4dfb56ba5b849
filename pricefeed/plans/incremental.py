"""Incremental refresh of the daily trend, and keyed replacement.

The trend's high-water mark is the largest load time it has seen. Vendor-days
holding staging rows loaded after the mark are *touched*; they are
re-aggregated from all their rows (so late and backfilled rows update old
days) and replace their old trend rows. The stored trend is partitioned by
``price_date``, and a dynamic overwrite replaces whole dates, so every
touched date is written with all of its vendors, untouched ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.session import materialize
from pricefeed.operators.marts import EMPTY_MARK, TREND_COLUMNS, price_trend
from pricefeed.sources.sinks import read_partitioned, replace_partitions, table_exists


def high_water_mark(trend: DataFrame) -> DataFrame:
    """One row: the largest ``last_ingested_at``, or the fixed floor when empty."""
    return trend.agg(
        F.coalesce(F.max("last_ingested_at"), F.lit(EMPTY_MARK).cast("timestamp")).alias("mark")
    )


def touched_groups(staging: DataFrame, mark) -> DataFrame:
    """Distinct ``(vendor, price_date)`` of staging rows loaded strictly after ``mark``."""
    return (
        staging.where(F.col("ingested_at") > F.lit(mark).cast("timestamp"))
        .select("vendor", F.to_date("observed_at").alias("price_date"))
        .distinct()
    )


def replace_by_key(target: DataFrame, delta: DataFrame, keys) -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def trend_delta(staging: DataFrame, touched: DataFrame) -> DataFrame:
    """Trend rows of the touched vendor-days, re-aggregated from all their rows."""
    rows = staging.withColumn("_d", F.to_date("observed_at")).join(
        touched.withColumnRenamed("price_date", "_d"), ["vendor", "_d"], "left_semi"
    ).drop("_d")
    return price_trend(rows)


def refreshed_trend(stored: DataFrame, staging: DataFrame, mark) -> DataFrame:
    """The trend after folding in rows loaded since ``mark``."""
    delta = trend_delta(staging, touched_groups(staging, mark))
    return replace_by_key(stored, delta, "trend_key")


def read_mark(trend: DataFrame):
    """The high-water mark as a Python value (one aggregate row)."""
    return high_water_mark(trend).first()["mark"]


def persist_dates(merged: DataFrame, dates: DataFrame, path: str) -> int:
    """Rewrite the stored trend's partitions for ``dates`` from ``merged``."""
    rows = merged.join(dates.select("price_date").distinct(), "price_date", "left_semi")
    return replace_partitions(rows.select(*TREND_COLUMNS), path, "price_date", clustered=True)


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, TREND_COLUMNS)


def refresh_stored_trend(spark: SparkSession, staging: DataFrame, path: str) -> DataFrame:
    """Refresh the trend stored at ``path`` with staging rows loaded since its mark.

    Builds it whole when it does not exist yet. Returns the stored trend.
    """
    if not table_exists(spark, path):
        replace_partitions(price_trend(staging), path, "price_date", clustered=True)
        return read_trend(spark, path)
    stored = read_trend(spark, path)
    mark = read_mark(stored)
    touched = touched_groups(staging, mark)
    delta = trend_delta(staging, touched)
    # Materialize the new rows of the touched dates before overwriting them,
    # since they are computed from the stored table itself.
    merged = replace_by_key(stored, delta, "trend_key")
    rows = merged.join(touched.select("price_date").distinct(), "price_date", "left_semi")
    staged = materialize(rows)
    replace_partitions(staged.select(*TREND_COLUMNS), path, "price_date", clustered=True)
    return read_trend(spark, path)
