"""Jobs that land, write and read back tables."""

import datetime
import decimal
import json

import pytest
from pyspark.sql import functions as F

import compare
from pricefeed import jobs
from pricefeed.sources import tables as tb


def _by_value(df):
    return df.withColumn("extras", F.expr("to_json(parse_json(extras))"))


def _accepted(spark, folder):
    harmonized = jobs.harmonize_feeds(spark, folder)
    rejects = jobs.conform_rejects(spark, folder).select("batch_id", "seq")
    return harmonized.join(rejects, ["batch_id", "seq"], "left_anti")


def test_land_bronze_round_trip(spark, sf0001):
    landed = jobs.land_bronze(spark, sf0001)
    source = jobs.bronze_dedupe(spark, sf0001)
    got = {(r.batch_id, r.seq): r for r in landed.collect()}
    want = {(r.batch_id, r.seq): r for r in source.collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert (g.vendor, g.dt, g.scraped_at) == (w.vendor, w.dt, w.scraped_at)
        try:
            source_value = json.loads(w.raw_payload)
        except ValueError:
            source_value = None
        if isinstance(source_value, dict):
            assert g.raw_payload.strip() == w.raw_payload.strip()
        else:
            assert g.raw_payload == w.raw_payload


def test_bronze_envelope_keeps_payload(spark, sf0001):
    rows = jobs.bronze_envelope(spark, sf0001).collect()
    source = tb.feed_records(spark, sf0001).collect()
    assert len(rows) == len(source)
    by_key = {(r.batch_id, r.seq): r for r in source}
    for r in rows[:500]:
        env = json.loads(r.envelope)
        assert list(env) == ["vendor", "scraped_at", "raw_payload"]
        src = by_key[(r.batch_id, r.seq)]
        assert env["vendor"] == src.vendor
        assert env["scraped_at"].endswith("+00:00") and len(env["scraped_at"]) == 32
        try:
            value = json.loads(src.raw_payload)
        except ValueError:
            value = None
        if isinstance(value, dict):
            assert env["raw_payload"] == value
        else:
            assert env["raw_payload"] == src.raw_payload


def test_run_day_writes_the_batch_as_harmonized(spark, sf0001):
    feed = tb.feed_records(spark, sf0001)
    day = feed.agg(F.max("dt")).first()[0].isoformat()
    batch = jobs.first_batch_of_day(feed, day)
    got = jobs.run_day(spark, sf0001, day=day)
    want = _accepted(spark, sf0001).where(F.col("batch_id") == batch)
    assert compare.diff(compare.spark_rows(_by_value(got)), compare.spark_rows(_by_value(want))) == ""


def test_backfill_range_equals_batch_by_batch(spark, sf0001):
    got = jobs.backfill_range(spark, sf0001, start="2026-05-01", end="2026-05-31")
    in_range = tb.feed_records(spark, sf0001).where("dt between '2026-05-01' and '2026-05-31'")
    want = _accepted(spark, sf0001).join(in_range.select("batch_id", "seq").distinct(), ["batch_id", "seq"], "left_semi")
    assert compare.diff(compare.spark_rows(_by_value(got)), compare.spark_rows(_by_value(want))) == ""


def test_silver_dedupe_keeps_first_load(spark, sf001):
    got = jobs.silver_dedupe(spark, sf001)
    assert got.count() == tb.product_price(spark, sf001).select("batch_id", "seq").distinct().count()
    assert got.groupBy("batch_id", "seq").count().where("count > 1").count() == 0


DAY_ONE, DAY_TWO = datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)


def _map(spark, price="cost"):
    return spark.createDataFrame(
        [("corner_shop", "item", "product_name"), ("corner_shop", price, "price_rand")],
        "vendor string, raw_field string, canonical_field string",
    )
