"""Schema drift on a stream, with the last type of each vendor field as stored state.

For callers who want only drift. Each micro-batch compares its records with the
registry that the one before it left, and stores the registry it leaves itself: one
row for each vendor field, which never expires. The comparison is that of the batch
jobs, so a vendor field that most records carry is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricefeed.operators.payload import field_observations
from pricefeed.plans.ingest import prepare_records
from pricefeed.session import materialize
from pricefeed.streaming.ingest import StreamTables, registry_seed, start_stream, write_drift


def start_drift(
    spark: SparkSession, bronze_root: str, tables: StreamTables, drift_log_seed: DataFrame | None, detected_at,
    landings_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that appends drift events to ``tables.drift_log``, each once."""
    seed = registry_seed(drift_log_seed)

    def handle(records: DataFrame, epoch: int) -> None:
        observations = materialize(field_observations(prepare_records(records, json_texts=False)))
        write_drift(observations, epoch, tables, seed, detected_at)

    return start_stream(spark, bronze_root, tables, handle, landings_per_trigger, available_now)
