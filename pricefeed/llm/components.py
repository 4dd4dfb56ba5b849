"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.scratch import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: for each id in a link, the smallest id it is connected with.

    ``links`` has two bigint columns ``a`` and ``b``. Every pass first hangs
    the larger neighbours of each id on its smallest one, then the smaller
    neighbours, until nothing moves; the number of passes grows with the
    logarithm of the longest path. Only minimums are aggregated, so an id with
    very many links is combined before the shuffle. Links that hold a null or
    join an id to itself are left out.
    """
    tree = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a != b").distinct())
    state = _state(tree)
    while True:
        both = tree.union(tree.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = settled(small.union(least).distinct())
        before, state = state, _state(tree)
        if state == before:
            break
    roots = tree.select("v").distinct()
    return tree.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.select("v", "v"))


def _state(tree: DataFrame) -> tuple[int, int | None]:
    row = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
