"""Running totals over a whole table in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.llm.scratch import settled


def running_totals(df: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all earlier rows as ``total``.

    Rows are dealt to tasks by ranges of ``order`` and kept so in the checkpoint
    folder. Each range is then summed on its own, from the sum of those before it.
    Only one row for each range meets in one place. ``order`` should tell rows
    apart, so that no range grows large; rows equal in it follow in any order.
    """
    ranged = settled(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(F.broadcast(before), "_range").withColumn(total, F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside")
