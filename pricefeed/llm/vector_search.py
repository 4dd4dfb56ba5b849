"""Exact nearest vectors by inner product, over quantised cells first.

Each component is a whole number; its cell is that number without the lowest
bits. The cells alone bound the inner product with a query from both sides, by a
margin that depends on the query only. A task scans the cells of its vectors,
reads the exact vectors with the best bounds, and then only those whose upper
bound still reaches the kth score found: the result is certain, not estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that a task compares at once, and the width of a cell.
VECTORS, QUERIES, CELL = 4096, 512, 8


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(False))


def best_of(query: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best vectors: number of the query, ids and scores."""
    cells = np.floor_divide(vectors, CELL)
    scanned = (query @ cells.T) * CELL
    low = np.minimum(query, 0).sum(axis=1) * (CELL - 1)
    high = np.maximum(query, 0).sum(axis=1) * (CELL - 1)
    scanned[own[:, None] == ids[None, :]] = -np.inf
    for n, bound in enumerate(scanned):
        if len(ids) > k:
            head = np.argpartition(-bound, k - 1)[:k]
            certain = max((bound[head] + low[n]).min(), np.sort(np.where(bound[head] > -np.inf, vectors[head] @ query[n], -np.inf))[0])
            near = np.flatnonzero((bound + high[n] >= certain) & (bound > -np.inf))
        else:
            near = np.flatnonzero(bound > -np.inf)
        score = vectors[near] @ query[n]
        order = np.lexsort((ids[near], -score))[:k]
        yield n, ids[near][order], score[order]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, VECTORS):
            part = batch.slice(at, VECTORS)
            ids, values = part.column("vec_id").to_numpy(), part.column("vector")
            size = values.value_lengths().to_numpy()
            yield pa.record_batch({
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "sizes": pa.array([size.astype(np.int32).tobytes()], pa.binary()),
                "vectors": pa.array([np.floor(1024 * values.flatten().to_numpy()).tobytes()], pa.binary()),
            })


def _matrix(sizes: bytes, values: bytes, width: int) -> np.ndarray:
    """Vectors as rows; missing components are zero."""
    size = np.frombuffer(sizes, np.int32)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = np.frombuffer(values)
    return out


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Components count as floor(1024 x). Queries are the rows whose ``vec_id`` is
    divisible by ``every``; candidates are all rows with another ``vec_id``. Ties
    go to the smaller id. Rows without an id and vectors that are null or hold a
    null, NaN or infinity take no part; a shorter vector counts as followed by
    zeros. Scores are exact up to 2^53.

    Queries travel in blocks of about 512 and vectors in packs of 4,096; every
    pack meets every block once.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    asked = usable.where(F.col("vec_id") % every == 0).distinct()
    blocks = -(-asked.count() // QUERIES) or 1
    spread = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks))

    packed = "ids binary, sizes binary, vectors binary"
    query = (
        asked.repartition(blocks, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .mapInArrow(_packed, packed)
        .select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "sizes", "vectors")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    )
    packs = usable.mapInArrow(_packed, packed).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, values, own, q_sizes, q_values = (batch.column(c)[row].as_py() for c in ("ids", "sizes", "vectors", "q_ids", "q_sizes", "q_vectors"))
                width = max(np.frombuffer(sizes, np.int32).max(), np.frombuffer(q_sizes, np.int32).max())
                own, ids = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64)
                for n, near, score in best_of(_matrix(q_sizes, q_values, width), own, _matrix(sizes, values, width), ids, k):
                    if int(own[n]) in best:
                        near, score = (np.concatenate(x) for x in zip(best[int(own[n])], (near, score)))
                        order = np.lexsort((near, -score))[:k]
                        near, score = near[order], score[order]
                    best[int(own[n])] = near, score
        if best:
            yield pa.record_batch({
                "query_id": pa.array(np.repeat(list(best), [len(x) for x, _ in best.values()]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([x for x, _ in best.values()])),
                "score": pa.array(np.concatenate([x for _, x in best.values()]).astype(np.int64)),
            })

    found = packs.join(query, "part").drop("part").mapInArrow(compared, "query_id long, vec_id long, score long")
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(top.alias("top")).select("query_id", F.posexplode("top")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", (-F.col("col.minus")).alias("score")
    )
