"""Landed records to silver rows and drift events.

The chain is: de-duplicate ``(batch_id, seq)`` -> parse each payload once
-> drift window over the field observations -> map fields, parse prices,
capture extras -> join the sparse drift flags back -> apply the silver
limits. Rows never pass through the Spark driver; the boundaries are shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.operators.drift import (
    DEFAULT_CHUNK_ROWS,
    attach_flags,
    detect_drift,
    record_flags,
    registry_after,
    registry_snapshot,
)
from pricefeed.operators.harmonize import harmonize, with_field_map, with_reject_reason
from pricefeed.operators.payload import dedupe_records, field_observations, parse_records, usable
from pricefeed.sources.tables import SILVER_COLUMNS


def prepare_records(feed: DataFrame, json_texts: bool = True) -> DataFrame:
    """De-duplicated, parsed and triaged records of a feed (see :func:`parse_records`)."""
    return parse_records(dedupe_records(feed), json_texts=json_texts)


def drift_resume(
    parsed: DataFrame,
    drift_log: DataFrame | None = None,
    prior: DataFrame | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Drift events of parsed records, continuing from a registry.

    The registry is the snapshot of ``drift_log`` (none: start empty),
    advanced by ``prior`` parsed records that arrived before these.
    """
    seed = registry_snapshot(drift_log) if drift_log is not None else None
    if prior is not None:
        seed = registry_after(field_observations(prior), seed)
    return detect_drift(field_observations(parsed), seed, chunk_rows)


def event_time(dt) -> F.Column:
    """Event time of a record: midnight UTC of its logical day."""
    return F.to_timestamp(F.col(dt) if isinstance(dt, str) else dt)


@dataclass
class IngestResult:
    """Outputs of turning landed records into silver."""

    harmonized: DataFrame  # every usable record, with ``reject_reason``
    events: DataFrame  # drift events

    @property
    def accepted(self) -> DataFrame:
        return silver_rows(self.harmonized)

    @property
    def conform_rejects(self) -> DataFrame:
        return self.harmonized.where(F.col("reject_reason").isNotNull()).select(
            "batch_id", "seq", "vendor", "product_name", F.col("reject_reason").alias("reason")
        )


def harmonize_records(
    parsed: DataFrame,
    field_map: DataFrame,
    events: DataFrame,
    load_time,
) -> DataFrame:
    """Canonical rows of all usable records, with drift flags, clocks and ``reject_reason``."""
    mapped = with_field_map(usable(parsed), field_map)
    rows = harmonize(mapped)
    rows = attach_flags(rows, record_flags(events))
    rows = rows.withColumns({
        "observed_at": event_time("dt"),
        "ingested_at": F.lit(load_time).cast("timestamp"),
    })
    return with_reject_reason(rows)


def ingest(
    parsed: DataFrame,
    field_map: DataFrame,
    drift_log: DataFrame | None,
    load_time,
    prior: DataFrame | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> IngestResult:
    """Drift events and harmonized rows of parsed records."""
    events = drift_resume(parsed, drift_log, prior, chunk_rows)
    return IngestResult(harmonize_records(parsed, field_map, events, load_time), events)


def silver_rows(harmonized: DataFrame) -> DataFrame:
    """Rows that fit the silver table, in its column order."""
    return harmonized.where(F.col("reject_reason").isNull()).select(*SILVER_COLUMNS)
