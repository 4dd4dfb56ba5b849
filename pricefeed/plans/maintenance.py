"""Silver maintenance: removing loads that a replay or retry doubled."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricefeed.session import materialize
from pricefeed.operators.audits import silver_dedupe
from pricefeed.sources.sinks import replace_partitions


def rewrite_silver_deduped(spark: SparkSession, path: str) -> int:
    """Rewrite the silver table at ``path`` without doubled loads.

    Only batches holding a repeated ``(batch_id, seq)`` are rewritten; the
    kept rows are materialized in the checkpoint folder first, because the
    rewrite replaces the very files they are read from. Returns the number
    of rows written to the rewritten batches.
    """
    silver = spark.read.parquet(path)
    doubled = (
        silver.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select("batch_id").distinct()
    )
    affected = silver.join(doubled, "batch_id", "left_semi")
    kept = materialize(silver_dedupe(affected))
    return replace_partitions(kept, path, "batch_id")
