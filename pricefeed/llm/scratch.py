"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.session import shared_dir


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a DataFrame as Parquet and returns the table read back.

    The tables lie below the shared folder, so a lost executor costs no
    results, and go when the block ends; whatever the block returns must not
    read them any more (see :func:`settled`).
    """
    root = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    made = 0

    def store(df: DataFrame) -> DataFrame:
        nonlocal made
        made += 1
        df.write.parquet(f"{root}/{made}", compression="zstd")
        _release_shuffles(spark)
        return spark.read.schema(df.schema).parquet(f"{root}/{made}")

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _release_shuffles(spark: SparkSession) -> None:
    """Free the executors' disks of shuffle files that no table needs any more.

    Spark deletes them once the driver's garbage collector finds them unused, and
    a driver with little to do may not collect for hours.
    """
    spark._jvm.System.gc()


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is; for narrow stored tables."""
    return F.broadcast(df) if df.count() <= rows else df


def settled(df: DataFrame) -> DataFrame:
    """The rows computed and kept in the shared checkpoint folder, without their history."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
