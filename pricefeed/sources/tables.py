"""Reading the input tables and the silver, drift and mart tables.

Every table is a Parquet dataset addressed by a folder and a name, so a
caller decides where data lives. Reads are lazy: filters and column choices
made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricefeed.session import configure_session

FEED_RECORDS = "feed_records"
VENDOR_FIELD_MAP = "vendor_field_map"
PRODUCT_PRICE = "product_price"
SCHEMA_DRIFT_LOG = "schema_drift_log"
REDESIGNED_FEEDS = "redesigned_feeds"

# Silver columns in table order (the row id is stamped on load).
SILVER_COLUMNS = (
    "batch_id", "seq", "vendor", "product_name", "price_rand", "discounted_price_rand",
    "original_price_rand", "extras", "schema_drift_fields", "observed_at", "ingested_at",
)

SILVER_SCHEMA = (
    "batch_id bigint, seq bigint, vendor string, product_name string, "
    "price_rand decimal(10,2), discounted_price_rand decimal(10,2), "
    "original_price_rand decimal(10,2), extras string, schema_drift_fields array<string>, "
    "observed_at timestamp, ingested_at timestamp"
)

DRIFT_EVENT_COLUMNS = ("vendor", "field", "kind", "old_type", "new_type", "detected_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table of a folder."""
    configure_session(spark)
    return spark.read.parquet(table_path(folder, name))


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_RECORDS)


def vendor_field_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VENDOR_FIELD_MAP)


def product_price(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_PRICE)


def schema_drift_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCHEMA_DRIFT_LOG)
