"""Harmonization: every vendor shape into one canonical price observation.

A vendor field map ``(vendor, raw_field, canonical_field)`` is configuration.
It is folded into one ``map<raw_field, canonical_field>`` per vendor and
joined to the records by vendor; the map is a handful of rows per vendor, so
Spark broadcasts it (its size is measured by the planner) and the mapping
itself is narrow, per record, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.json_fields import field_json, field_label, object_text, type_label_of, value_json_of
from pricefeed.functions.once import computed_once
from pricefeed.functions.prices import (
    BEYOND_PRICES,
    CURRENCY_CHARS,
    PRICE_TYPE,
    exceeds_money,
    is_numeral,
    normalize_price,
    to_money,
)

PRODUCT_NAME = "product_name"
PRICE_FIELDS = ("price_rand", "discounted_price_rand", "original_price_rand")
LOYALTY = "loyalty_discount_pct"
CANONICAL_FIELDS = (PRODUCT_NAME, *PRICE_FIELDS, LOYALTY)
# Canonical fields without a silver column; they are folded into extras.
FOLDED_FIELDS = (LOYALTY,)
# Keys that folding never adds to extras.
NEVER_FOLDED = ("id", "ingested_at")

# Limits of the silver table columns.
MAX_VENDOR_LENGTH = 50
MAX_NAME_LENGTH = 200
REJECT_REASONS = ("vendor_too_long", "name_too_long", "price_overflow")


def vendor_maps(field_map: DataFrame) -> DataFrame:
    """One row per vendor: ``fmap`` = map of raw field to canonical field."""
    pairs = field_map.groupBy("vendor", "raw_field").agg(F.max("canonical_field").alias("canonical_field"))
    return pairs.groupBy("vendor").agg(
        F.map_from_entries(F.collect_list(F.struct("raw_field", "canonical_field"))).alias("fmap")
    )


def with_field_map(parsed: DataFrame, field_map: DataFrame) -> DataFrame:
    """Attach each record's vendor map as ``fmap`` (null for unmapped vendors)."""
    return parsed.join(vendor_maps(field_map), "vendor", "left")


def field_targets(fields: Column, fmap: Column) -> Column:
    """The canonical field that each field is mapped to, in payload order, with nulls for unmapped ones."""
    return F.transform(fields, lambda f: F.try_element_at(fmap, f["field"]))


def chosen_field(fields: Column, targets: Column, target: str) -> Column:
    """The record's field mapped to ``target`` at the last payload position, or null."""
    from_end = F.array_position(F.reverse(targets), target).cast("int")
    return F.when(from_end > 0, F.try_element_at(fields, -from_end))


def unmapped_fields(fields: Column, fmap: Column) -> Column:
    """Fields the vendor's map does not list (all of them without a map)."""
    return F.filter(fields, lambda f: ~F.coalesce(F.map_contains_key(fmap, f["field"]), F.lit(False)))


def map_vendor_fields(mapped: DataFrame) -> DataFrame:
    """One row per usable record and canonical field: which raw field feeds it."""
    mapped = mapped.withColumn("_targets", field_targets(F.col("fields"), F.col("fmap")))
    choices = F.array(*[
        F.struct(
            F.lit(target).alias("canonical_field"),
            chosen_field(F.col("fields"), F.col("_targets"), target).alias("c"),
        )
        for target in CANONICAL_FIELDS
    ])
    return mapped.select("batch_id", "seq", "vendor", F.inline(choices)).select(
        "batch_id", "seq", "vendor", "canonical_field",
        F.col("c.field").alias("source_field"),
        value_json_of(F.col("c.value"), field_label(F.col("c")), F.col("c.text")).alias("value_json"),
        field_label(F.col("c")).alias("type_label"),
    )


def price_field_values(mapped: DataFrame, currency_chars: str = CURRENCY_CHARS) -> DataFrame:
    """One row per record and present raw field mapped to a price-like target.

    Repeated keys were already reduced to their later value.
    """
    price_targets = F.array(*[F.lit(t) for t in (*PRICE_FIELDS, LOYALTY)])
    present = F.filter(
        F.col("fields"),
        lambda f: F.array_contains(price_targets, F.try_element_at(F.col("fmap"), f["field"])),
    )
    rows = mapped.select("batch_id", "seq", "vendor", F.inline(present))
    return rows.withColumn("type_label", type_label_of(F.col("value"), F.col("text"))).select(
        "batch_id", "seq", "vendor",
        F.col("field").alias("raw_field"),
        "type_label",
        normalize_price(F.col("value"), F.col("type_label"), currency_chars).alias("price"),
    )


def _folded_entries(chosen: dict[str, Column], unmapped: Column, currency_chars: str) -> list[Column]:
    out = []
    for target in FOLDED_FIELDS:
        if target in NEVER_FOLDED:
            continue
        c = chosen[target]
        amount = normalize_price(c["value"], field_label(c), currency_chars)
        already = F.exists(unmapped, lambda f: f["field"] == F.lit(target))
        entry = F.struct(
            F.lit(target).alias("field"),
            F.coalesce(amount.cast("string"), F.lit("null")).alias("value_json"),
        )
        out.append(F.when(c.isNotNull() & ~already, F.array(entry)).otherwise(F.array()))
    return out


def _with_choices(mapped: DataFrame) -> DataFrame:
    """Pick each canonical field's raw field and the unmapped fields once per record.

    Later expressions read these columns several times; computing them in
    their own projection keeps each array scan to one evaluation.
    """
    fields, fmap = F.col("fields"), F.col("fmap")
    cols = {f"_pick_{t}": chosen_field(fields, F.col("_targets"), t) for t in CANONICAL_FIELDS}
    cols["_unmapped"] = unmapped_fields(fields, fmap)
    return mapped.withColumn("_targets", field_targets(fields, fmap)).withColumns(cols).drop("_targets")


def extras_columns(fields: Column, fmap: Column, currency_chars: str = CURRENCY_CHARS) -> dict[str, Column]:
    """``extras`` (folded), ``captured_extras`` (unfolded) and ``unmapped_count``."""
    chosen = {t: chosen_field(fields, field_targets(fields, fmap), t) for t in FOLDED_FIELDS}
    return _extras_from(unmapped_fields(fields, fmap), chosen, currency_chars)


def _extras_from(unmapped: Column, chosen: dict[str, Column], currency_chars: str) -> dict[str, Column]:
    captured = F.transform(unmapped, lambda f: F.struct(f["field"].alias("field"), field_json(f).alias("value_json")))
    folded = F.concat(captured, *_folded_entries(chosen, unmapped, currency_chars))
    return {
        "extras": object_text(folded),
        "captured_extras": object_text(captured),
        "unmapped_count": F.size(unmapped),
    }


def harmonize(
    mapped: DataFrame,
    currency_chars: str = CURRENCY_CHARS,
) -> DataFrame:
    """Canonical columns of every usable record, before the silver limits.

    Input: usable parsed records with ``fmap``. Adds ``product_name``, the
    raw amounts ``<price>_amount`` (``decimal(20,2)``, its largest value for
    numerals that don't fit), the money columns
    (null when an amount does not fit ``decimal(10,2)``), ``extras``,
    ``captured_extras`` and ``unmapped_count``. Names are copied unchanged;
    a name that is not a JSON string is null. The later of two raw fields
    sharing a target wins even when its value is null.
    """
    picked = _with_choices(mapped)
    pick = {t: F.col(f"_pick_{t}") for t in CANONICAL_FIELDS}
    name = pick[PRODUCT_NAME]
    cols: dict[str, Column] = {
        PRODUCT_NAME: F.when(field_label(name) == "str", F.try_variant_get(name["value"], "$", "string")),
    }
    for target in PRICE_FIELDS:
        c = pick[target]
        cols[f"{target}_amount"] = F.coalesce(
            normalize_price(c["value"], field_label(c), currency_chars),
            F.when(is_numeral(c["value"], field_label(c), currency_chars), F.lit(BEYOND_PRICES).cast(PRICE_TYPE)),
        )
    out = computed_once(picked, cols).withColumns(_extras_from(F.col("_unmapped"), pick, currency_chars))
    out = out.withColumns({t: to_money(F.col(f"{t}_amount")) for t in PRICE_FIELDS})
    return out.drop("_unmapped", *[f"_pick_{t}" for t in CANONICAL_FIELDS])


def reject_reason(vendor: Column, name: Column, amounts: list[Column]) -> Column:
    """First silver limit a row breaks, or null when it fits."""
    overflow = F.lit(False)
    for a in amounts:
        overflow = overflow | F.coalesce(exceeds_money(a), F.lit(False))
    return (
        F.when(F.length(vendor) > MAX_VENDOR_LENGTH, F.lit("vendor_too_long"))
        .when(F.length(name) > MAX_NAME_LENGTH, F.lit("name_too_long"))
        .when(overflow, F.lit("price_overflow"))
    )


def with_reject_reason(harmonized: DataFrame) -> DataFrame:
    """Add ``reject_reason`` from the silver limits (null when the row fits)."""
    return harmonized.withColumn(
        "reject_reason",
        reject_reason(F.col("vendor"), F.col(PRODUCT_NAME), [F.col(f"{t}_amount") for t in PRICE_FIELDS]),
    )
