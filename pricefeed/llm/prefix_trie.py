"""A trie of conversations: which beginnings they share, and what sharing saves.

Every beginning of a conversation has a name, a 96-bit sum of hashes of its turns
and their places, so whole beginnings are compared without moving texts. The trie
is compacted: it keeps a node only where conversations part or end, and an edge
runs along the turns of the conversation that first went there, its owner.

Conversations are inserted in batches. Each edge can be looked up by its handle, the
name of its beginning whose depth is divisible by the highest power of two. With these a
conversation finds the edge at which it leaves the trie by fat binary search, in
as many steps as its length has binary digits. Then the turns of that edge tell where
exactly it leaves. Of the conversations that leave in one place with the same next turn,
one becomes the owner of a new edge; the others go with the next batch. The owner is
chosen by hash, so the number of batches grows slowly even with deeply nested
branches. Counts are then added up from the last batch to the first, and edges
expanded to one node for each depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.llm.scratch import scratch_tables, settled

Store = Callable[[DataFrame], DataFrame]


def _running(rows: DataFrame, order: list[str], store: Store, **values: Column) -> DataFrame:
    """``rows`` with the sum of each value over a conversation up to and including the row.

    Tasks hold ranges of ``order``, so a long conversation is spread over several. At most
    one conversation for each range began in an earlier one; only its sums are handed on.
    """
    ranged = store(rows.withColumns(values).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("conv_id", "part").agg(*(F.sum(c).alias(c) for c in values))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "part", *(F.sum(c).over(earlier).alias(f"before_{c}") for c in values)).where(f"before_{next(iter(values))} is not null")
    inside = Window.partitionBy("part", "conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({c: F.sum(c).over(inside) for c in values}).join(F.broadcast(carried), ["conv_id", "part"], "left")
    return summed.withColumns({c: F.col(c) + F.coalesce(f"before_{c}", F.lit(0)) for c in values}).drop("part", *(f"before_{c}" for c in values))


def _paths(turns: DataFrame, store: Store) -> DataFrame:
    """``conv_id, depth, name, bytes``: every beginning of every conversation; ``bytes`` are those of its texts."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.xxhash64(role, text).alias("high"), F.xxhash64(text, F.lit(1), role).alias("low"), F.octet_length(text).cast("bigint").alias("size"),
    )
    placed = _running(rows, ["conv_id", "turn", "high", "low"], store, depth=F.lit(1).cast("bigint")).drop("turn")
    high, low = F.xxhash64("depth", "high", "low"), F.pmod(F.xxhash64("low", "depth", "high"), F.lit(1 << 32))
    name = (high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(10,0)")).cast("decimal(30,0)")
    named = _running(placed.select("conv_id", "depth", name.alias("own"), "size"), ["conv_id", "depth"], store, name=F.col("own"), bytes=F.col("size"))
    return named.select("conv_id", "depth", F.col("name").cast("decimal(38,0)").alias("name"), "bytes", (F.col("bytes") - F.col("size")).alias("bytes_before"))


def _at(rows: DataFrame, paths: DataFrame, conv: str, depth: str, name: str, column: str = "name") -> DataFrame:
    """``rows`` with ``column`` of conversation ``conv`` at ``depth`` as ``name``; null where it has no such turn."""
    return rows.join(paths.select(F.col("conv_id").alias(conv), F.col("depth").alias(depth), F.col(column).alias(name)), [conv, depth], "left")


def fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return F.expr(f"{high} & shiftleft(-1L, length(bin({low} ^ {high})) - 1)")


def _edges(owners: DataFrame, cuts: DataFrame, paths: DataFrame) -> DataFrame:
    """``owner, low, high``: edges below depth ``low`` down to ``high``, with the names of their handle, first and last turn."""
    along = Window.partitionBy("owner").orderBy("high")
    edges = cuts.distinct().withColumnRenamed("depth", "high").join(owners.select("owner", "start"), "owner")
    edges = edges.select("owner", "high", F.coalesce(F.lag("high").over(along), "start").alias("low"))
    edges = edges.withColumn("fat", fattest("low", "high")).withColumn("one", F.col("low") + 1)
    for depth, name in (("fat", "handle"), ("one", "first"), ("high", "last")):
        edges = _at(edges, paths, "owner", depth, name)
    return edges.select("owner", "low", "high", "handle", "first", "last")


def _exits(waiting: DataFrame, edges: DataFrame, paths: DataFrame, steps: int, store: Store) -> DataFrame:
    """``conv_id, length, over, start``: the depth at which each conversation leaves the trie, and whose edge it leaves."""
    hits = {c: f"hit_{c}" for c in ("owner", "low", "high", "last")}
    handles = edges.select("handle", *(F.col(c).alias(hit) for c, hit in hits.items()))
    state = waiting.select("conv_id", "length", F.lit(0).cast("bigint").alias("a"), F.col("length").alias("b"))
    state = state.select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in zip(hits, ("bigint", "bigint", "bigint", "decimal(38,0)"))))
    for step in range(steps):
        asked = state.withColumn("fat", F.when(F.col("a") < F.col("b"), fattest("a", "b")))
        asked = _at(asked, paths, "conv_id", "fat", "handle").join(handles, "handle", "left")
        missed = F.col("hit_owner").isNull() & F.col("fat").isNotNull()
        state = asked.select(
            "conv_id", "length", F.coalesce("hit_high", "a").alias("a"), F.when(missed, F.col("fat") - 1).otherwise(F.col("b")).alias("b"),
            *(F.coalesce(hit, c).alias(c) for c, hit in hits.items()),
        )
        if step % 4 == 3:
            state = store(state)
    state = _at(state, paths, "conv_id", "high", "own_last")
    passed = F.when(F.col("own_last") == F.col("last"), F.col("high")).otherwise(F.coalesce("low", F.lit(0)))
    firsts = edges.select("first", *(F.col(c).alias(f"next_{c}") for c in ("owner", "low", "high")))
    found = _at(state.withColumn("passed", passed).withColumn("one", F.col("passed") + 1), paths, "conv_id", "one", "first").join(firsts, "first", "left")
    found = store(found.select("conv_id", "length", "owner", "passed", "next_owner", "next_low", "next_high"))

    along = found.where("next_owner is not null").select("conv_id", "next_owner", F.explode(F.sequence(F.col("next_low") + 1, F.least("next_high", "length"))).alias("depth"))
    both = _at(_at(along, paths, "conv_id", "depth", "name"), paths, "next_owner", "depth", "next_name")
    shared = both.where("name = next_name").groupBy("conv_id").agg(F.max("depth").alias("shared"))
    return found.join(shared, "conv_id", "left").select("conv_id", "length", F.coalesce("next_owner", "owner").alias("over"), F.coalesce("shared", "passed").alias("start"))


def _inserted(sequences: DataFrame, paths: DataFrame, store: Store) -> tuple[list[DataFrame], DataFrame]:
    """New edges of each batch (``owner, start, length, over``) and all conversations that end on another's edge (``conv_id, start, over``)."""
    waiting = sequences.where("length > 0").select("conv_id", "length")
    longest = waiting.agg(F.max("length")).first()[0] or 0
    none = F.lit(None).cast("bigint")
    batches: list[DataFrame] = []
    stops, cuts = [], []
    while waiting.take(1):
        if batches:
            owners = reduce(DataFrame.union, batches)
            edges = store(_edges(owners, reduce(DataFrame.union, cuts), paths))
            left = _exits(waiting, edges, paths, longest.bit_length() + 1, store)
        else:
            left = waiting.select("conv_id", "length", none.alias("over"), F.lit(0).cast("bigint").alias("start"))
        left = store(_at(left.withColumn("one", F.col("start") + 1), paths, "conv_id", "one", "next"))
        ended = left.where("length = start").select("conv_id", "start", "over")
        chosen = left.where("length > start").groupBy("next").agg(F.min_by(F.struct("conv_id", "start", "length", "over"), F.xxhash64("conv_id")).alias("new"))
        new = store(chosen.select(F.col("new.conv_id").alias("owner"), "new.start", "new.length", "new.over"))
        batches.append(new)
        stops.append(ended)
        cuts += [new.select("owner", F.col("length").alias("depth")), new.union(ended.select("conv_id", "start", "start", "over")).where("start > 0").select("over", "start")]
        waiting = left.where("length > start").join(new.select(F.col("owner").alias("conv_id")), "conv_id", "left_anti").select("conv_id", "length")
    return batches, reduce(DataFrame.union, stops) if stops else waiting.select("conv_id", F.col("length").alias("start"), none.alias("over"))


_SUMS = {"n_convs": F.sum, "first": F.min, "n_leaves": F.sum, "saved": F.sum, "n_children": F.sum}


def _counted(new: DataFrame, reached: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes on the edges of one batch, given what conversations and later edges bring to each."""
    zero = F.lit(0).cast("bigint")
    nodes = reached.join(new, "owner").groupBy("owner", "depth", "start", "length", "over").agg(*(f(c).alias(c) for c, f in _SUMS.items()))
    nodes = _at(_at(nodes, paths, "owner", "depth", "bytes", "bytes"), paths, "owner", "start", "start_bytes", "bytes")
    down, below = Window.partitionBy("owner").orderBy("depth"), Window.partitionBy("owner").orderBy(F.desc("depth"))
    ends = F.col("depth") == F.col("length")
    nodes = nodes.select(
        "owner", "start", "length", "over", "depth", "bytes", "saved",
        F.coalesce(F.lag("depth").over(down), "start").alias("low"), F.coalesce(F.lag("bytes").over(down), "start_bytes", zero).alias("low_bytes"),
        F.sum("n_convs").over(below).alias("n_convs"), F.min("first").over(below).alias("first"),
        F.sum(F.when(ends & (F.col("n_children") == 0), 1).otherwise(F.col("n_leaves"))).over(below).alias("n_leaves"),
        (F.col("n_children") + F.when(ends, 0).otherwise(1)).alias("n_children"),
    )
    own = (F.col("n_convs") - 1) * (F.col("bytes") - F.col("low_bytes"))
    return nodes.withColumn("total", F.sum(F.col("saved") + own).over(below)).withColumn("saved_below", F.col("total") - own).drop("saved", "length", "low_bytes")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each group, comma-joined; rows come sorted by group and id."""
    group, digest = None, None
    done: list[tuple] = []
    for batch in batches:
        for name, conv in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()):
            if digest is None or name != group:
                if digest is not None:
                    done.append((group, digest.hexdigest()))
                group, digest = name, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        if done:
            yield pa.record_batch([pa.array([name for name, _ in done], pa.decimal128(38, 0)), pa.array([text for _, text in done])], ["name", "ends_sha256"])
            done = []
    if digest is not None:
        yield pa.record_batch([pa.array([group], pa.decimal128(38, 0)), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken in the order of ``turn``, null first; turns that repeat a number
    follow in a fixed order of their own. A null role or text counts as empty, and turns
    without a conv_id are left out. ``conversations`` may name further ``conv_id`` without turns.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of
    turns, from 0 for the root, which all share. ``parent_conv_id`` is the ``conv_id`` one
    turn shorter, ``n_convs`` how many conversations begin so, ``n_children`` in how many
    ways they go on, and ``n_leaves`` how many ways there are to the end. ``saved_tokens``
    is what a shared store saves from here on: the UTF-8 bytes of each turn for every
    conversation but one. ``ends_sha256`` hashes the ids, in order, of those that end here.
    Without conversations there are no rows.
    """
    with scratch_tables(turns.sparkSession) as store:
        paths = store(_paths(turns, store))
        root = F.lit(0).cast("decimal(38,0)")
        ends = paths.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"), F.max("depth").alias("length"))
        if conversations is not None:
            empty = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
            ends = ends.unionByName(empty.join(ends, "conv_id", "left_anti").select("conv_id", root.alias("name"), F.lit(0).cast("bigint").alias("length")))
        ends = store(ends)
        sequences = store(ends.groupBy("name", "length").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
        digests = store(ends.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(_digest, "name decimal(38,0), ends_sha256 string"))
        paths = store(paths.join(sequences.select("conv_id"), "conv_id", "left_semi"))

        batches, stops = _inserted(sequences, paths, store)
        zero = F.lit(0).cast("bigint")
        plain = [F.col("conv_id").alias("first"), zero.alias("n_leaves"), zero.alias("saved"), zero.alias("n_children")]
        stopped = sequences.join(stops, "conv_id", "left").select(F.coalesce("over", "conv_id").alias("owner"), F.coalesce("start", "length").alias("depth"), "n_convs", *plain)
        reached, nodes = [stopped], []
        for new in reversed(batches):
            nodes.append(store(_counted(new, reduce(DataFrame.union, reached), paths)))
            reached.append(nodes[-1].where("low = start").select(F.col("over").alias("owner"), F.col("start").alias("depth"), "n_convs", "first", "n_leaves", F.col("total").alias("saved"), F.lit(1).cast("bigint").alias("n_children")))
        top = reduce(DataFrame.union, reached).where("depth = 0").agg(*(f(c).alias(c) for c, f in _SUMS.items())).where("n_convs > 0")
        first = top.select("first").first()
        top = top.select(
            F.col("first").alias("conv_id"), zero.alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"), root.alias("name"),
        )
        found = top.unionByName(_expanded(reduce(DataFrame.union, nodes), paths, first[0])) if nodes else top
        return settled(found.join(digests, "name", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("name"))


def _expanded(nodes: DataFrame, paths: DataFrame, first: int) -> DataFrame:
    """One row for each depth of every edge; only the lowest has several ways on or an end."""
    above = nodes.select(F.col("owner").alias("up_owner"), F.col("depth").alias("low"), F.col("first").alias("up_first"))
    edges = nodes.withColumn("up_owner", F.when(F.col("low") > F.col("start"), F.col("owner")).otherwise(F.col("over"))).join(above, ["up_owner", "low"], "left")
    rows = edges.withColumnsRenamed({"depth": "high", "bytes": "high_bytes"}).withColumn("depth", F.explode(F.sequence(F.col("low") + 1, "high")))
    rows = rows.join(paths.withColumnRenamed("conv_id", "owner"), ["owner", "depth"])
    return rows.select(
        F.col("first").alias("conv_id"), "depth", F.when(F.col("depth") > F.col("low") + 1, F.col("first")).otherwise(F.coalesce("up_first", F.lit(first))).alias("parent_conv_id"),
        "n_convs", F.when(F.col("depth") == F.col("high"), F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_below") + (F.col("n_convs") - 1) * (F.col("high_bytes") - F.col("bytes_before"))).alias("saved_tokens"), "name",
    )
