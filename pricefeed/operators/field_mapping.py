"""Help with field maps: likely renames in a vendor's feed, and proposals for vendors without a map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.json_fields import field_label
from pricefeed.functions.prices import normalize_price
from pricefeed.operators.harmonize import PRODUCT_NAME
from pricefeed.operators.payload import usable

NULL_LABEL = "NoneType"


def rename_candidates(parsed: DataFrame) -> DataFrame:
    """Per vendor, pairs of fields where one appears on the day the other is first missing, with a type in common.

    Days are logical days with usable records, whatever order they arrived in, so a late
    batch of an old day moves nothing. A field still sent on the vendor's last day has
    not disappeared. Nulls are no type. Only one row for each field and day is compared.
    """
    records = usable(parsed)
    order = Window.partitionBy("vendor").orderBy("dt")
    days = records.select("vendor", "dt").distinct().select("vendor", "dt", F.lead("dt").over(order).alias("next_dt"))
    fields = records.select("vendor", "dt", F.explode_outer("fields").alias("f")).where("f is not null").groupBy("vendor", "dt", F.col("f.field").alias("field")).agg(
        F.count("*").alias("n"), F.array_remove(F.collect_set(field_label(F.col("f"))), NULL_LABEL).alias("labels")
    )
    lives = fields.groupBy("vendor", "field").agg(
        F.sum("n").alias("records"), F.min("dt").alias("first"), F.max("dt").alias("dt"),
        F.min_by("labels", "dt").alias("first_labels"), F.max_by("labels", "dt").alias("last_labels"),
    )
    gone = lives.join(days, ["vendor", "dt"]).select("vendor", F.col("field").alias("old_field"), F.col("next_dt").alias("change_date"), "last_labels", F.col("records").alias("old_records"))
    come = lives.select("vendor", F.col("field").alias("new_field"), F.col("first").alias("change_date"), "first_labels", F.col("records").alias("new_records"))
    pairs = gone.join(come, ["vendor", "change_date"]).withColumn("type_labels", F.sort_array(F.array_intersect("last_labels", "first_labels")))
    return pairs.where(F.size("type_labels") > 0).select("vendor", "old_field", "new_field", "change_date", "type_labels", "old_records", "new_records")


def proposed_field_map(parsed: DataFrame, field_map: DataFrame) -> DataFrame:
    """Mappings for vendors without any, by how most other vendors map a field of that name, case aside.

    Ties go to the alphabetically first canonical field. ``support`` counts the vendors that
    map the name so, ``records`` the vendor's usable records with the field, and ``fitting`` those
    whose value suits the target: text for a product name, a price for anything else.
    """
    votes = field_map.groupBy(F.lower("raw_field").alias("name"), "canonical_field").agg(F.count_distinct("vendor").alias("support"))
    choice = votes.groupBy("name").agg(F.min(F.struct((-F.col("support")).alias("minus"), "canonical_field")).alias("best"))
    choice = choice.select("name", "best.canonical_field", (-F.col("best.minus")).alias("support"))
    new = usable(parsed).join(field_map.select("vendor").distinct(), "vendor", "left_anti")
    fields = new.select("vendor", F.explode_outer("fields").alias("f")).where("f is not null").withColumn("name", F.lower("f.field")).join(F.broadcast(choice), "name")
    fits = F.when(F.col("canonical_field") == PRODUCT_NAME, field_label(F.col("f")) == "str").otherwise(normalize_price(F.col("f.value"), field_label(F.col("f"))).isNotNull())
    return fields.groupBy("vendor", F.col("f.field").alias("raw_field"), "canonical_field", "support").agg(
        F.count("*").alias("records"), F.count_if(fits).alias("fitting")
    ).select("vendor", "raw_field", "canonical_field", "support", "records", "fitting")
