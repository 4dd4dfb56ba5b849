"""Payloads that are almost JSON objects, and numbers that must keep their form."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricefeed.functions.json_fields import field_json
from pricefeed.operators import analytics, drift, marts, payload
from pricefeed.operators.harmonize import harmonize, with_reject_reason

# Deliberately corrupted lines, made up for the test.
BROKEN = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},', '{"a":1}],"q":[{}', '[1] 2']
WHOLE = '{"size":22.0,"list":[1.0,2],"big":1234567890123456789012345678901234567890123,"long":12345678901234567890.0,"deep":{"x":[5.0,{"y":7}]},"text":"1.0"}'


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(1, n, "v", dt.date(2026, 1, 1), dt.datetime(2026, 1, 2), text) for n, text in enumerate([*BROKEN, "[1]", WHOLE])]
    return spark.createDataFrame(rows, "batch_id long, seq long, vendor string, dt date, scraped_at timestamp, raw_payload string")


def test_only_whole_objects_are_usable(feed):
    status = [row.payload_status for row in payload.parse_records(feed).orderBy("seq").collect()]
    assert status == ["malformed"] * len(BROKEN) + ["not_object", "ok"]


def test_numbers_keep_their_form_at_every_depth(feed):
    found = {row.field: (row.value_json, row.type_label) for row in payload.unwrap_payload(payload.parse_records(feed)).collect()}
    assert found == {
        "size": ("22.0", "float"), "list": ("[1.0,2]", "list"), "big": ("1234567890123456789012345678901234567890123", "int"),
        "long": ("12345678901234567890.0", "float"), "deep": ('{"x":[5.0,{"y":7}]}', "dict"), "text": ('"1.0"', "str"),
    }


def test_huge_prices_are_rejected(spark):
    rows = [(1, 1, "v", '{"p":1e20}'), (1, 2, "v", '{"p":"R100000000000000000000"}'), (1, 3, "v", '{"p":"none"}'), (1, 4, "v", '{"p":99999999.99}')]
    parsed = payload.parse_records(spark.createDataFrame(rows, "batch_id long, seq long, vendor string, raw_payload string"))
    mapped = parsed.withColumn("fmap", F.create_map(F.lit("p"), F.lit("price_rand")))
    assert {row.seq: row.reject_reason for row in with_reject_reason(harmonize(mapped)).collect()} == {1: "price_overflow", 2: "price_overflow", 3: None, 4: None}


def test_drift_feed_ranks_every_event_once(spark):
    events = spark.range(300_000).select(
        "id", F.lit("v").alias("vendor"), F.lit("f").alias("field"), F.lit("new_field").alias("kind"), F.lit(None).cast("string").alias("old_type"), F.lit("int").alias("new_type"),
        F.timestamp_seconds(F.col("id") % 1000).alias("detected_at"), (F.col("id") % 77).alias("batch_id"), "id",
    ).toDF("id", "vendor", "field", "kind", "old_type", "new_type", "detected_at", "batch_id", "seq")
    row = marts.drift_feed(events).agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("id")).first()
    assert tuple(row) == (300_000, 300_000, 1, 300_000, 300_000)


def test_product_coverage(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", None)], "vendor string, product_name string")
    assert {tuple(row) for row in analytics.approx_product_coverage(rows).collect()} == {("a", 2.0, 3), ("b", 0.0, 1)}


def test_filters_do_not_parse_payloads_again(spark):
    feed = spark.range(3).selectExpr("id as batch_id", "id as seq", "'v' as vendor", """concat('{"a": ', id, '}') as raw_payload""")
    observations = payload.field_observations(payload.parse_records(feed))
    plan = observations._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "MapType" in line]
    assert [(row.seq, row.field, row.type_label) for row in observations.orderBy("seq").collect()] == [(n, "a", "int") for n in range(3)]


def test_repeated_keys_keep_their_first_place_and_last_value(spark):
    rows = [(1, 1, "v", '{"a":1,"b":"x","a":[2.0],"c":null,"b":7}'), (1, 2, "v", "{}"), (1, 3, "v", '{"tags":["]",{"b":1}],"a":true}')]
    parsed = payload.parse_records(spark.createDataFrame(rows, "batch_id long, seq long, vendor string, raw_payload string"))
    found = {(row.seq, row.field_pos, row.field, row.value_json, row.type_label) for row in payload.unwrap_payload(parsed).collect()}
    assert found == {
        (1, 0, "a", "[2.0]", "list"), (1, 1, "b", "7", "int"), (1, 2, "c", "null", "NoneType"),
        (3, 0, "tags", '["]",{"b":1}]', "list"), (3, 1, "a", "true", "bool"),
    }


def test_types_are_told_only_for_fields_in_use(spark):
    feed = spark.range(3).selectExpr("id as batch_id", "id as seq", "'v' as vendor", """concat('{"a": ', id, '}') as raw_payload""")
    plan = payload.parse_records(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert "schema_of_variant" not in plan and "to_json" not in plan


def test_values_are_kept_as_text_only_where_variants_fall_short(spark):
    texts = ['{"a":1,"b":"x","c":2.0,"d":1e3}', '{"a" : [2.0]}', '{"a":1234567890123456789012}']
    rows = [(1, n, "v", text) for n, text in enumerate(texts)]
    feed = spark.createDataFrame(rows, "batch_id long, seq long, vendor string, raw_payload string")
    kept = lambda parsed: {row.seq for row in parsed.where(F.exists("fields", lambda f: f["text"].isNotNull())).collect()}
    parsed, for_types = payload.parse_records(feed), payload.parse_records(feed, json_texts=False)
    assert (kept(parsed), kept(for_types)) == ({1, 2}, {2})
    found = {(row.seq, row.field): (row.value_json, row.type_label) for row in payload.unwrap_payload(parsed).collect()}
    assert found == {
        (0, "a"): ("1", "int"), (0, "b"): ('"x"', "str"), (0, "c"): ("2.0", "float"), (0, "d"): ("1000.0", "float"),
        (1, "a"): ("[2.0]", "list"), (2, "a"): ("1234567890123456789012", "int"),
    }
    labels = {(row.seq, row.field): row.type_label for row in payload.field_observations(for_types).collect()}
    assert labels == {key: label for key, (_, label) in found.items()}


def test_a_value_is_described_once_inside_a_lambda(spark):
    rows = spark.range(1).select(F.array(F.struct(F.parse_json(F.lit("2.0")).alias("value"), F.lit("2.0").alias("text"))).alias("fields"))
    described = rows.select(F.transform("fields", field_json).alias("json"))
    assert described.first().json == ["2.0"]
    assert described._jdf.queryExecution().analyzed().toString().count("schema_of_variant") == 1


def test_the_registry_is_built_without_sorting_fields(spark):
    rows = [(1, 1, "v", "a", "int"), (1, 2, "v", "a", "str"), (2, 1, "v", "a", "int"), (1, 9, "v", "b", "str"), (1, 8, "v", "b", "int")]
    seen = drift.registry_after(spark.createDataFrame(rows, "batch_id long, seq long, vendor string, field string, type_label string"))
    assert {tuple(row) for row in seen.collect()} == {("v", "a", "int"), ("v", "b", "str")}
    first_steps = seen._jdf.queryExecution().sparkPlan().toString().splitlines()[-3:]
    assert any("HashAggregate" in line for line in first_steps) and not any("SortAggregate" in line for line in first_steps)


def test_drift_is_the_same_however_records_are_cut_into_chunks(spark):
    labels = ["int", "int", "str", "str", "str", "int", "int", "int", "str"]
    rows = [(1, n, "v", "a", 0, label) for n, label in enumerate(labels)]
    seen = spark.createDataFrame(rows, "batch_id long, seq long, vendor string, field string, field_pos int, type_label string")
    for chunk_rows in (1, 3, 4, 100):
        events = {(e.seq, e.kind, e.old_type, e.new_type) for e in drift.detect_drift(seen, chunk_rows=chunk_rows).collect()}
        assert events == {(0, "new_field", None, "int"), (2, "type_change", "int", "str"), (5, "type_change", "str", "int"), (8, "type_change", "int", "str")}
