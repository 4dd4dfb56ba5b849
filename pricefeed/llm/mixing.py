"""Interleaving of sources by target weights, fair at every point of the stream.

Each source's documents form blocks of about equal bytes, and its weight tells how many
blocks of the whole stream are its own. With a share ``w`` of all slots, block ``q`` is
released at slot ``q / w`` and due by slot ``(q + 1) / w``; of the released blocks the one
due first takes the next slot. At any point, each source has then given its share of all
slots to within one block, however many sources there are.

Sources that are short for their weight start again, which repeats documents;
nothing is left out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.order import running_totals
from pricefeed.llm.scratch import settled, small_side


def schedule(blocks: Iterable[tuple[str, int]], slots: int) -> Iterator[tuple[str, int, int, int, int]]:
    """Source, block, slot, release and deadline for each of ``slots``, earliest deadline first.

    ``blocks`` has each source's number of blocks, the largest first; they add up to ``slots``.
    Only sources with blocks still to come are held in memory.
    """
    sources = iter(blocks)
    unseen = next(sources, None)
    waiting: list[tuple[int, int, str, int, int]] = []
    later: list[tuple[int, int, str, int, int]] = []
    for now in range(slots):
        while later and later[0][0] <= now:
            release, deadline, *block = heapq.heappop(later)
            heapq.heappush(waiting, (deadline, release, *block))
        if unseen and (not waiting or -(-slots // unseen[1]) <= waiting[0][0]):
            source, count = unseen
            release, deadline, block = 0, -(-slots // count), 0
            unseen = next(sources, None)
        else:
            deadline, release, source, block, count = heapq.heappop(waiting)
        yield source, block, now, release, deadline
        if block + 1 < count:
            heapq.heappush(later, ((block + 1) * slots // count, -(-(block + 2) * slots // count), source, block + 1, count))


def _turns(plan: DataFrame, slots: int) -> DataFrame:
    """The schedule as rows. One task makes it in order, at one step for each block, not for each document."""
    columns = ["source", "block", "slot", "release", "deadline"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = schedule((pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns))), slots)
        while rows := list(islice(turns, 10_000)):
            yield pa.record_batch([pa.array(values) for values in zip(*rows)], columns)

    ordered = plan.select("source", "needed").repartition(1).sortWithinPartitions(F.desc("needed"), "source")
    return ordered.mapInArrow(run, "source string, block long, slot long, release long, deadline long")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.8, block_bytes: int = 1 << 16) -> DataFrame:
    """``doc_id, source, text_hash, size, epoch, block, slot, release, deadline``: when each document is due.

    Without ``weights`` a source weighs its bytes to the power ``smoothing``, which
    favours small sources. The stream is as long as the source needs that has most bytes
    for its weight; the others repeat their blocks while their weight asks for whole
    ones. Sources that weigh less, or are not in ``weights``, come once. A null source
    counts as the empty name. Documents of a source come in an order set by a hash of
    their id; a document longer than a block fills as many as it needs. Every document
    appears in epoch 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = settled(docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + 1).cast("long").alias("size"),
    ))
    placed = settled(running_totals(rows.withColumn("order", F.xxhash64("doc_id")), ["source", "order", "doc_id", "text_hash"], "size", "before"))
    sizes = placed.groupBy("source").agg(F.sum("size").alias("bytes"), F.min("before").alias("start"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame([(name, float(weight)) for name, weight in weights.items()], "source string, weight double")
        sizes = sizes.join(given, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sizes = settled(sizes.withColumn("blocks", F.ceil(F.col("bytes") / block_bytes)))
    length = sizes.where("weight > 0").agg(F.max(F.col("bytes") / block_bytes / F.col("weight"))).first()[0] or 0.0
    plan = sizes.withColumn("needed", F.greatest("blocks", F.floor(F.col("weight") * length)))
    turns = settled(_turns(plan, plan.agg(F.sum("needed")).first()[0] or 0))
    first = F.floor((F.col("before") - F.col("start")) / block_bytes)
    return (
        placed.join(small_side(plan), "source")
        .withColumn("first", first)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.floor((F.col("needed") - 1 - F.col("first")) / F.col("blocks"))))))
        .withColumn("block", F.col("first") + F.col("epoch") * F.col("blocks"))
        .join(small_side(turns), ["source", "block"])
        .select("doc_id", "source", "text_hash", "size", "epoch", "block", "slot", "release", "deadline")
    )


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` in the order of the mixture, repeated where a source has to start again."""
    times = mixed(docs, weights).groupBy("doc_id", "text_hash", "source", "epoch").agg(F.min("slot").alias("slot"))
    times = times.groupBy("doc_id", "text_hash", "source").agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    text, source = F.coalesce(F.col("d.text").cast("string"), F.lit("")), F.coalesce(F.col("d.source").cast("string"), F.lit(""))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.xxhash64(text) == F.col("t.text_hash")) & (source == F.col("t.source"))
    found = docs.alias("d").join(times.alias("t"), same).select("d.*", F.explode("t.slots").alias("_slot"))
    return found.repartitionByRange("_slot", "doc_id").sortWithinPartitions("_slot").drop("_slot")
