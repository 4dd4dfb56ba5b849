"""Writing silver, the drift log and the marts as Parquet tables.

* A warehouse's tables are partitioned by logical day and batch and written
  with dynamic partition overwrite: a run replaces the folders it covers and
  nothing else, so a retried or replayed batch never doubles rows.
* Marts are replaced whole on every build.
* The trend is partitioned by ``price_date``; an incremental refresh rewrites
  only the touched dates, each with all of its vendors.

Every writer returns the number of rows written, counted while writing (no
second pass over the data); an empty input writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from pricefeed.session import configure_session


# Partition columns of a warehouse's tables, in folder order.
RUN_KEY = ["dt", "batch_id"]
# Rows per file at most, so that no write task grows with a batch.
ROWS_PER_FILE = 1_000_000


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that is filled in when an action runs it."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def rows_counted(obs: Observation) -> int:
    """Rows counted by :func:`counted`; a plan the optimizer proved empty reports none."""
    from py4j.protocol import Py4JJavaError

    try:
        return int(obs.get.get("rows", 0) or 0)
    except Py4JJavaError:
        return 0


def replace_partitions(df: DataFrame, path: str, partition_col: str, clustered: bool = False) -> int:
    """Write ``df`` under ``path`` partitioned by ``partition_col``, replacing
    exactly the partitions present in ``df``; returns rows written.

    ``clustered`` gathers each partition's rows into one task first, giving
    one file per partition; use it only where a partition is small by
    construction (a mart's day), never for data whose partitions grow with
    volume (a landing run of silver).
    """
    configure_session(df.sparkSession)
    rows, obs = counted(df, f"write-{partition_col}")
    laid_out = rows.repartition(partition_col) if clustered else rows.sortWithinPartitions(partition_col)
    writer = laid_out.write.partitionBy(partition_col)
    # A new table has nothing to replace: a plain append creates it without
    # the folder-by-folder commit of a dynamic overwrite.
    if table_exists(df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
    return rows_counted(obs)


def append_batches(df: DataFrame, path: str) -> int:
    """Append rows by batch: a batch written again replaces its earlier rows."""
    return replace_partitions(df, path, "batch_id")


def replace_runs(rows: DataFrame, scope: DataFrame, path: str) -> int:
    """Replace all rows of the days and batches in ``scope`` by ``rows``; returns how many those are.

    Every day and batch also gets one row without ``seq``, because only
    folders that are written to get replaced; :func:`read_runs` leaves these out.
    """
    configure_session(rows.sparkSession)
    obs = Observation("runs")
    marked = rows.unionByName(scope.select(*RUN_KEY).distinct(), allowMissingColumns=True)
    counted_rows = marked.observe(obs, F.count("seq").alias("rows"))
    part = F.floor(F.coalesce("seq", F.lit(0)) / F.lit(ROWS_PER_FILE))
    writer = counted_rows.repartition(*RUN_KEY, part).write.partitionBy(*RUN_KEY).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return rows_counted(obs)


def read_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by :func:`replace_runs`: the columns of ``schema`` and ``dt``."""
    configure_session(spark)
    return spark.read.schema(f"{schema}, dt date").parquet(path).where("seq is not null")


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace a table whole (a full mart refresh); returns rows written."""
    configure_session(df.sparkSession)
    rows, obs = counted(df, "overwrite")
    rows.write.mode("overwrite").parquet(path)
    return rows_counted(obs)


def read_partitioned(spark: SparkSession, path: str, columns) -> DataFrame:
    """A table written by :func:`replace_partitions`, in the given column order."""
    configure_session(spark)
    return spark.read.parquet(path).select(*columns)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a table of format ``fmt`` has been written at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
