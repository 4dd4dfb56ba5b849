"""Landed records: de-duplication, payload triage and unwrapping.

Arrival order is ``(batch_id, seq)``; a replayed landing repeats a
``(batch_id, seq)`` with identical content, so that pair names a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.json_fields import field_label, is_blank, is_one_value, parse_payload_map, parse_payload_texts, value_json_of
from pricefeed.functions.once import computed_once

RECORD_KEY = ["batch_id", "seq"]

# Triage outcomes of a landed payload.
USABLE = "ok"
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"


def dedupe_records(feed: DataFrame) -> DataFrame:
    """One row per ``(batch_id, seq)``, with how many landed rows carried it.

    Copies are identical, so any one stands for all. The aggregate combines
    copies map-side before the shuffle, so even a hot group of copies sends
    one row per task. The payload is an aggregate output rather than a grouping key, so
    later filters on the parsed payload stay above the de-duplication and
    each payload is parsed once.
    """
    return feed.groupBy(*RECORD_KEY).agg(
        F.any_value("vendor").alias("vendor"),
        F.any_value("dt").alias("dt"),
        F.any_value("scraped_at").alias("scraped_at"),
        F.any_value("raw_payload").alias("raw_payload"),
        F.count(F.lit(1)).alias("copies"),
    )


def payload_fields(payload_map: Column, texts: Column) -> Column:
    """Top-level fields of a parsed payload in payload order; ``texts`` has its values as written, or is null.

    A key repeated in one object keeps its first position and its later
    value. Each element is ``struct(field, value, text)``;
    ``field_label`` and ``field_json`` describe one of them.
    """
    keys, values = F.map_keys(payload_map), F.map_values(payload_map)
    written = F.coalesce(F.map_values(texts), F.array().cast("array<string>"))
    distinct_keys = F.array_distinct(keys)

    def last_of(key: Column) -> Column:
        index = (F.size(keys) - F.array_position(F.reverse(keys), key)).cast("int")
        return F.struct(key.alias("field"), F.get(values, index).alias("value"), F.get(written, index).alias("text"))

    in_order = F.arrays_zip(keys.alias("field"), values.alias("value"), written.alias("text"))
    return F.when(F.size(distinct_keys) == F.size(keys), in_order).otherwise(F.transform(distinct_keys, last_of))


def parse_records(records: DataFrame, payload: str = "raw_payload", json_texts: bool = True) -> DataFrame:
    """Parse every payload once and triage it.

    Adds ``payload_status`` (``ok``, ``blank``, ``malformed`` or
    ``not_object``) and ``fields`` (see :func:`payload_fields`, null unless
    the payload is one JSON object). Types and JSON texts are left to those who
    need them, and for most fields nobody does. Without ``json_texts`` the fields are good for
    types and prices, but not for their JSON texts. Narrow: no shuffle.
    """
    texts = parse_payload_texts(F.col(payload), nested=json_texts)
    parsed = computed_once(records, {"_map": parse_payload_map(F.col(payload)), "_texts": texts})
    status = (
        F.when(F.col("_map").isNotNull(), F.lit(USABLE))
        .when(is_blank(F.col(payload)), F.lit(BLANK))
        .when(is_one_value(F.col(payload)), F.lit(NOT_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )
    return (
        parsed.withColumn("payload_status", status)
        .withColumn("fields", F.when(F.col("_map").isNotNull(), payload_fields(F.col("_map"), F.col("_texts"))))
        .drop("_map", "_texts")
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Records whose payload is one JSON object."""
    return parsed.where(F.col("payload_status") == USABLE)


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Records quarantined because the payload is not one JSON object, with a reason."""
    return parsed.where(F.col("payload_status").isin(MALFORMED, NOT_OBJECT)).select(
        "batch_id", "seq", "vendor", "raw_payload", F.col("payload_status").alias("reason")
    )


def _each_field(parsed: DataFrame) -> DataFrame:
    """One row per top-level field of each usable record, with its type.

    The outer form, because the plain one first tests the array's size in a filter of
    its own, which builds all fields a second time.
    """
    rows = usable(parsed).select("batch_id", "seq", "vendor", F.posexplode_outer("fields").alias("field_pos", "_field"))
    return rows.where(F.col("field_pos").isNotNull()).select(
        "batch_id", "seq", "vendor", "field_pos", "_field.*", field_label(F.col("_field")).alias("type_label")
    )


def unwrap_payload(parsed: DataFrame) -> DataFrame:
    """Top-level fields of usable records with position, JSON text and type."""
    value_json = value_json_of(F.col("value"), F.col("type_label"), F.col("text")).alias("value_json")
    return _each_field(parsed).select("batch_id", "seq", "vendor", "field_pos", "field", value_json, "type_label")


def field_observations(parsed: DataFrame) -> DataFrame:
    """``(batch_id, seq, vendor, field_pos, field, type_label)`` per field of each usable record."""
    return _each_field(parsed).select("batch_id", "seq", "vendor", "field_pos", "field", "type_label")
