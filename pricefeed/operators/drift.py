"""Schema drift: new fields and type changes per vendor, in arrival order.

The known type of a vendor field is always its type on the previous record
that carried the field, so drift detection is a ``lag`` over each
``(vendor, field)`` in ``(batch_id, seq)`` order. One vendor field can carry
a large share of all records, so the lag runs in two passes:

1. within chunks of at most ``chunk_rows`` consecutive records of a batch,
   which keeps every chunk's first carrier and every change inside it;
2. across the chunk summaries of each vendor field (one row per chunk),
   seeded with the registry carried over from earlier runs.

Dropping repeats keeps every transition, so the result equals a single
pass, whatever the split into batches, chunks or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.session import materialize

NEW_FIELD = "new_field"
TYPE_CHANGE = "type_change"
DRIFT_KINDS = (NEW_FIELD, TYPE_CHANGE)

EVENT_COLUMNS = ["batch_id", "seq", "vendor", "field", "kind", "old_type", "new_type", "field_pos"]

# Consecutive records of a batch compared in one task in the first pass.
DEFAULT_CHUNK_ROWS = 1_000_000


def registry_snapshot(drift_log: DataFrame) -> DataFrame:
    """Current known type of every vendor field, from a drift log.

    The latest event by ``(batch_id, seq, id)`` decides the type. One row
    per vendor field, with the number of events and the last batch.
    """
    order = F.struct("batch_id", "seq", "id")
    return drift_log.groupBy("vendor", "field").agg(
        F.max_by("new_type", order).alias("type"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("batch_id", order).alias("last_batch_id"),
    )


def registry_as_of(drift_log: DataFrame, as_of) -> DataFrame:
    """The registry as it stood at ``as_of``, from events detected by then."""
    past = drift_log.where(F.col("detected_at") <= F.lit(as_of).cast("timestamp"))
    return registry_snapshot(past).select("vendor", "field", "type")


def registry_after(observations: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Registry after a set of field observations, on top of ``seed``.

    A field's known type is its label on the last record that carried it;
    fields never carried keep their seed type. An aggregate, not a window:
    it combines map-side, so hot vendor fields do not skew it. The last carrier of
    each type in each batch comes first, because a plain number can be kept up to
    date in a hash table, while the latest label needs its rows sorted.
    """
    last_carriers = observations.groupBy("vendor", "field", "batch_id", "type_label").agg(F.max("seq").alias("seq"))
    seen = last_carriers.groupBy("vendor", "field").agg(
        F.max_by("type_label", F.struct("batch_id", "seq")).alias("type")
    )
    return seen if seed is None else laid_over(seen, seed)


def laid_over(newer: DataFrame, older: DataFrame) -> DataFrame:
    """A registry with the types of ``newer``, and those of ``older`` for fields that it lacks."""
    kept = older.select("vendor", "field", "type").join(newer.select("vendor", "field"), ["vendor", "field"], "left_anti")
    return newer.unionByName(kept)


def detect_drift(
    observations: DataFrame,
    seed: DataFrame | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Drift events of field observations, in arrival order.

    ``observations`` holds ``batch_id, seq, vendor, field, field_pos,
    type_label``, one row per field of each record. ``seed`` is a registry
    ``(vendor, field, type)``: a known field whose first carrier has another
    type gives ``type_change``; an unknown field gives ``new_field``.
    """
    obs = observations.select(
        "batch_id", "seq", "vendor", "field", "field_pos", "type_label",
        F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint").alias("chunk"),
    )
    in_chunk = Window.partitionBy("vendor", "field", "batch_id", "chunk").orderBy("seq")
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = obs.select(
        "*",
        F.lag("type_label").over(in_chunk).alias("_prev"),
        F.row_number().over(in_chunk).alias("_rn"),
    )
    # Only chunk heads and changes inside chunks matter from here on: a few
    # rows per chunk plus the actual drift. The last of them has the label that
    # the chunk ends with. They are stored once, so the parse and the first pass
    # are not repeated for the two uses below.
    scanned = scanned.where((F.col("_rn") == 1) | ~F.col("_prev").eqNullSafe(F.col("type_label")))
    scanned = materialize(scanned.withColumn("_last", F.last("type_label").over(whole_chunk)))

    inner_changes = scanned.where(
        (F.col("_rn") > 1) & ~F.col("_prev").eqNullSafe(F.col("type_label"))
    ).select(
        "batch_id", "seq", "vendor", "field",
        F.lit(TYPE_CHANGE).alias("kind"),
        F.col("_prev").alias("old_type"),
        F.col("type_label").alias("new_type"),
        "field_pos",
    )

    heads = scanned.where(F.col("_rn") == 1).select(
        "vendor", "field", "batch_id", "chunk", "seq", "field_pos", "type_label",
        F.col("_last").alias("last_label"),
        F.lit(False).alias("_seed"),
    )
    if seed is not None:
        seeds = seed.select(
            "vendor", "field",
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("bigint").alias("chunk"),
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("int").alias("field_pos"),
            F.lit(None).cast("string").alias("type_label"),
            F.col("type").alias("last_label"),
            F.lit(True).alias("_seed"),
        )
        heads = heads.unionByName(seeds)
    across = Window.partitionBy("vendor", "field").orderBy(
        F.col("batch_id").asc_nulls_first(), F.col("chunk").asc_nulls_first()
    )
    linked = heads.select(
        "*", F.lag(F.struct(F.col("last_label").alias("label"))).over(across).alias("_before")
    ).where(~F.col("_seed"))
    head_events = linked.where(
        F.col("_before").isNull() | ~F.col("_before.label").eqNullSafe(F.col("type_label"))
    ).select(
        "batch_id", "seq", "vendor", "field",
        F.when(F.col("_before").isNull(), F.lit(NEW_FIELD)).otherwise(F.lit(TYPE_CHANGE)).alias("kind"),
        F.col("_before.label").alias("old_type"),
        F.col("type_label").alias("new_type"),
        "field_pos",
    )
    return head_events.unionByName(inner_changes)


def record_flags(events: DataFrame) -> DataFrame:
    """Per record with events: the drifted fields in payload order."""
    return events.groupBy("batch_id", "seq").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("field_pos", "field"))), lambda s: s["field"]
        ).alias("drift_fields")
    )


def attach_flags(records: DataFrame, flags: DataFrame, name: str = "schema_drift_fields") -> DataFrame:
    """Left-join drift flags onto records; records without events get an empty array."""
    joined = records.join(flags.withColumnRenamed("drift_fields", "_flags"), ["batch_id", "seq"], "left")
    return joined.withColumn(
        name, F.coalesce(F.col("_flags"), F.array().cast("array<string>"))
    ).drop("_flags")
