"""A small hand-checked scenario through drift, harmonization and every mart.

Three vendors, three landing runs; run 3 arrives late for the earlier day.
Vendors, payloads and prices are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricefeed.operators import marts
from pricefeed.plans import incremental, ingest
from pricefeed.sources import sinks

FEED = [
    (1, 1, "harbour_mart", "2026-03-05", '{"label":"Lentils 500g","cost":12.5,"shelf":4}'),
    (1, 2, "harbour_mart", "2026-03-05", '{"label":"Olive oil","cost":90.0,"club":81.0}'),
    (1, 3, "quick_stop", "2026-03-05", '{"what":"Lentils 500g","amount":"R14.00"}'),
    (1, 4, "green_cellar", "2026-03-05", '{"goods":"Olive oil","tag":75.5,"before":99.0}'),
    (2, 5, "quick_stop", "2026-03-06", '{"what":"Olive oil","amount":80}'),
    (2, 6, "quick_stop", "2026-03-06", '{"what":null,"amount":3}'),
    (2, 7, "green_cellar", "2026-03-06", '{"goods":"Lentils 500g","tag":"free"}'),
    (3, 8, "quick_stop", "2026-03-05", '{"what":"Lentils 500g","amount":"R1,010.00"}'),
]

FIELD_MAP = [
    ("harbour_mart", "label", "product_name"),
    ("harbour_mart", "cost", "price_rand"),
    ("harbour_mart", "club", "discounted_price_rand"),
    ("quick_stop", "what", "product_name"),
    ("quick_stop", "amount", "price_rand"),
    ("green_cellar", "goods", "product_name"),
    ("green_cellar", "tag", "price_rand"),
    ("green_cellar", "before", "original_price_rand"),
]

BASE_LOAD = dt.datetime(2026, 9, 10)


def D(x):
    return Decimal(x)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(b, s, v, dt.date.fromisoformat(d), dt.datetime(2026, 9, 10), p) for b, s, v, d, p in FEED]
    return spark.createDataFrame(
        rows, "batch_id bigint, seq bigint, vendor string, dt date, scraped_at timestamp, raw_payload string"
    )


@pytest.fixture(scope="module")
def field_map(spark):
    return spark.createDataFrame(FIELD_MAP, "vendor string, raw_field string, canonical_field string")


@pytest.fixture(scope="module")
def result(feed, field_map):
    parsed = ingest.prepare_records(feed)
    return ingest.ingest(parsed, field_map, None, "2026-09-10 00:00:00", chunk_rows=2)


@pytest.fixture(scope="module")
def silver(result):
    rows = result.accepted.withColumn(
        "ingested_at", F.lit(BASE_LOAD).cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("batch_id"))
    )
    return rows.withColumn("id", F.col("seq"))


def test_drift_events(result):
    events = {tuple(r) for r in result.events.select("seq", "vendor", "field", "kind", "old_type", "new_type").collect()}
    assert sum(1 for e in events if e[3] == "new_field") == 9
    assert {e for e in events if e[3] == "type_change"} == {
        (5, "quick_stop", "amount", "type_change", "str", "int"),
        (6, "quick_stop", "what", "type_change", "str", "NoneType"),
        (7, "green_cellar", "tag", "type_change", "float", "str"),
        (8, "quick_stop", "what", "type_change", "NoneType", "str"),
        (8, "quick_stop", "amount", "type_change", "int", "str"),
    }


def test_silver_and_staging(silver):
    assert silver.count() == 8
    assert marts.staging_prices(silver).count() == 6
    flags = {r.seq: list(r.schema_drift_fields) for r in silver.collect()}
    assert flags[2] == ["club"]
    assert flags[3] == flags[8] == ["what", "amount"]


def test_price_comparison(silver):
    got = {
        (r.product_name, r.vendor): (r.effective_price_rand, r.cheapest_price_rand, r.premium_over_cheapest_rand,
                                     r.observed_at.date().isoformat())
        for r in marts.price_comparison(marts.latest_per_key(marts.staging_prices(silver))).collect()
    }
    assert got == {
        ("Lentils 500g", "harbour_mart"): (D("12.50"), D("12.50"), D("0.00"), "2026-03-05"),
        ("Lentils 500g", "quick_stop"): (D("1010.00"), D("12.50"), D("997.50"), "2026-03-05"),
        ("Olive oil", "green_cellar"): (D("75.50"), D("75.50"), D("0.00"), "2026-03-05"),
        ("Olive oil", "quick_stop"): (D("80.00"), D("75.50"), D("4.50"), "2026-03-06"),
        ("Olive oil", "harbour_mart"): (D("81.00"), D("75.50"), D("5.50"), "2026-03-05"),
    }


def test_vendor_position(silver):
    latest = marts.latest_per_key(marts.staging_prices(silver))
    got = {tuple(r) for r in marts.vendor_position(marts.price_comparison(latest), latest).collect()}
    assert got == {
        ("harbour_mart", 2, 1, D("0.500"), D("2.75"), D("5.50"), 1, D("0.500")),
        ("green_cellar", 1, 1, D("0.500"), D("0.00"), D("0.00"), 0, D("0.000")),
        ("quick_stop", 2, 0, D("0.000"), D("501.00"), D("997.50"), 0, D("0.000")),
    }


EXPECTED_TREND = {
    ("2026-03-05", "harbour_mart"): (2, D("46.75"), D("12.50"), D("81.00"), 1),
    ("2026-03-05", "quick_stop"): (2, D("512.00"), D("14.00"), D("1010.00"), 3),
    ("2026-03-05", "green_cellar"): (1, D("75.50"), D("75.50"), D("75.50"), 1),
    ("2026-03-06", "quick_stop"): (1, D("80.00"), D("80.00"), D("80.00"), 2),
}


def _trend_map(rows):
    return {
        (r.price_date.isoformat(), r.vendor): (
            r.observation_count, r.avg_effective_price_rand, r.min_effective_price_rand,
            r.max_effective_price_rand, int((r.last_ingested_at - BASE_LOAD).total_seconds() // 3600),
        )
        for r in rows
    }


def test_price_trend(silver):
    trend = marts.price_trend(marts.staging_prices(silver)).collect()
    assert _trend_map(trend) == EXPECTED_TREND
    assert {r.trend_key for r in trend} == {f"{v}|{d}" for d, v in EXPECTED_TREND}


def test_trend_refreshed_after_each_batch_equals_full(spark, silver, scratch_dir):
    path = f"{scratch_dir}/trend"
    for batch in (1, 2, 3):
        staging = marts.staging_prices(silver.where(F.col("batch_id") <= batch))
        incremental.refresh_stored_trend(spark, staging, path)
    stored = incremental.read_trend(spark, path).collect()
    assert _trend_map(stored) == EXPECTED_TREND


def test_replace_by_key_keeps_other_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    delta = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    got = {tuple(r) for r in incremental.replace_by_key(target, delta, "k").collect()}
    assert got == {("a", 1), ("b", 20), ("c", 30)}


def test_batch_writes_replace_instead_of_doubling(silver, scratch_dir):
    path = f"{scratch_dir}/silver"
    assert sinks.append_batches(silver.where("batch_id <= 2"), path) == 7
    assert sinks.append_batches(silver.where("batch_id > 2"), path) == 1
    assert sinks.append_batches(silver.where("batch_id = 1"), path) == 4
    assert sinks.append_batches(silver.limit(0), path) == 0
    assert silver.sparkSession.read.parquet(path).count() == 8
