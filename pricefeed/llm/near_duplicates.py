"""Near-duplicate documents by fast similarity sketches, banding and full comparison.

A document is the set of its distinct word shingles. Its sketch has a fixed
number of bins. In each round every shingle is thrown into one bin by a hash of
the round, and a bin keeps the smallest value of the first round that reached
it; after as many rounds as there are bins, round ``bins + i`` throws all
shingles into bin ``i``. So every bin fills, after few rounds as a rule, and the
share of equal bins of two documents is concentrated around their Jaccard
similarity as it is for independent minimums, at a fraction of the hashing.

Documents that agree in a whole band of bins are compared on their full sets.
Of each such bucket, the smallest id is the hub, and every member is first
compared with its hub only. What is left are pairs of documents with a common
hub that lie in different components. Of those, three tests leave out the ones
that can't be similar enough: set sizes, the distances to the hub (Jaccard
distance obeys the triangle inequality), and one bit of each bin of the
sketches, which in similar documents differ in more than :func:`most_bits` places
with a probability of about one in a hundred thousand. The members of such groups
get a second sketch with more bins for this, as many of them may lie just below the
wanted similarity. Large groups of copies thus cost a comparison for each member,
not for each pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.components import connected_components
from pricefeed.llm.scratch import scratch_tables, settled, small_side
from pricefeed.llm.words import chain, lists, mix, sliced, u64, words

#: At a similarity of 0.8 a pair shares no band with a probability of 9 in a million.
BANDS, BAND_ROWS = 63, 8
#: Bins of the second sketch, in words of 64 bits.
FINE_WORDS = 64
_EMPTY = u64(-1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of all texts, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, its whole sequence;
    one without words has none.
    """
    found = words(texts, lower=True)
    names, count = found.names(), np.diff(found.first)
    per_text = np.maximum(count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - found.first[:-1], per_text)
    last = np.repeat(found.first[1:], per_text)
    shingles = names[start]
    for k in range(1, size):
        inside = start + k < last
        shingles[inside] = chain(shingles[inside], names[start[inside] + k])
    for a, b in zip(first.tolist(), first[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][per_text > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def similarity_sketches(items: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` filled values for each set; rows of empty sets stay at the largest value."""
    size = np.diff(first)
    sketch = np.full(len(size) * bins, _EMPTY)
    owner, live = np.repeat(np.arange(len(size)), size), np.flatnonzero(size)
    for turn in range(2 * bins):
        if not len(live):
            break
        hashed = mix(items + u64(0xD1B54A32D192ED03 * (turn + 1)))
        if turn < bins:
            into = ((hashed & u64(0xFFFFFFFF)) * u64(bins) >> u64(32)).astype(np.int64)
        else:
            into = turn - bins
        np.minimum.at(sketch, owner * bins + into, u64(turn << 32) | (hashed >> u64(32)))
        open_ = (sketch.reshape(-1, bins)[live] == _EMPTY).any(axis=1)
        if not open_.all():
            live = live[open_]
            keep = np.isin(owner, live)
            items, owner = items[keep], owner[keep]
    return sketch.reshape(-1, bins)


def _sketched(size: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, first = shingle_sets(batch.column("text"), size)
        count = np.diff(first)
        sums = [np.concatenate([[u64(0)], np.cumsum(mix(items + u64(k)), dtype=np.uint64)])[first] for k in (1, 2)]
        sketch = similarity_sketches(items, first, BANDS * BAND_ROWS).reshape(len(count), BANDS, BAND_ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(count), BANDS)).copy()
        for k in range(BAND_ROWS):
            keys = chain(keys, sketch[:, :, k])
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(count.astype(np.int64)),
            "set_a": pa.array((sums[0][1:] - sums[0][:-1]).view(np.int64)),
            "set_b": pa.array((sums[1][1:] - sums[1][:-1]).view(np.int64)),
            "bits": lists(_bits(sketch).reshape(-1), np.arange(len(count) + 1) * BAND_ROWS),
            "bands": lists(keys[count > 0].reshape(-1).view(np.int64), np.concatenate([[0], np.cumsum((count > 0) * BANDS)])),
        })

    return rows


def _bits(sketch: np.ndarray) -> np.ndarray:
    """The lowest bit of every bin: a 63-bit number for each row of the bands."""
    place = u64(1) << np.arange(BANDS, dtype=np.uint64)
    return ((sketch & u64(1)) * place[None, :, None]).sum(axis=1, dtype=np.uint64).view(np.int64)


def most_bits(bins: int, reach: float) -> int:
    """How many of ``bins`` bits may differ within a Jaccard distance of ``reach``: the mean and 4.7 deviations."""
    share = reach / 2
    return int(bins * share + 4.7 * (bins * share * (1 - share)) ** 0.5)


def _finely_sketched(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = batch.column("items")
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(sets).to_numpy(zero_copy_only=False))])
    sketch = similarity_sketches(sets.flatten().to_numpy().view(np.uint64), first, 64 * FINE_WORDS)
    bits = np.packbits((sketch & u64(1)).astype(bool), axis=1).view(np.int64)
    return pa.record_batch({"id": batch.column("id"), "fine": lists(bits.reshape(-1), np.arange(len(bits) + 1) * FINE_WORDS)})


def _with_sets(size: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, first = shingle_sets(batch.column("text"), size)
        return pa.record_batch({"id": batch.column("doc_id"), "items": lists(items.view(np.int64), first)})

    return rows


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row for each row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles (words
    split at ASCII white space, A-Z lower-cased) have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest doc_id that links lead
    to; ``kept`` marks the documents that carry it. Documents without words are
    linked with nothing, and so are rows without a doc_id, whose component is
    null and which are kept. Rows that repeat a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(texts.mapInArrow(sliced(_sketched(shingle_words)), "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"))
        known = sketches.where("doc_id is not null and n_shingles > 0")
        same_set = store(known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("bits").alias("bits"), F.first("bands").alias("bands")))
        copies = known.join(same_set.select("set_a", "set_b", F.col("id").alias("b")), ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), "b").where("a != b")

        keys = same_set.select("id", F.explode("bands").alias("key"))
        hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("other")).where("hub < other").select("key", "hub")
        spokes = store(keys.join(hubs, "key").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
        wanted = small_side(store(spokes.select("a").union(spokes.select("b")).distinct()))
        sets = store(texts.join(wanted, texts.doc_id == wanted.a).select("doc_id", "text").mapInArrow(sliced(_with_sets(shingle_words)), "id long, items array<long>").distinct())

        reach = 1 - percent / 100
        linked = F.col("distance") <= reach + 1e-12
        spokes = store(_compared(spokes, sets))
        links = store(copies.union(spokes.where(linked).select("a", "b")))
        found = store(connected_components(links))
        placed = store(_open_groups(spokes, found))
        members = small_side(store(placed.select("id").distinct()))
        fine = store(sets.join(members, "id").mapInArrow(sliced(_finely_sketched, "items", 1 << 18), "id long, fine array<long>"))
        rest = store(_open_pairs(placed, same_set.select("id", "n_shingles", "bits").join(fine, "id"), reach))
        if rest.take(1):
            found = connected_components(links.union(_compared(rest, sets).where(linked).select("a", "b")))
        return settled(
            sketches.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, distance``: the Jaccard distance of full sets."""
    left, right = (sets.select(F.col("id").alias(side), F.col("items").alias(f"{side}_items")) for side in "ab")
    both = F.size(F.array_intersect("a_items", "b_items"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("a_items") + F.size("b_items") - both).alias("either"))
        .select("a", "b", (1 - F.col("both") / F.col("either")).alias("distance"))
    )


def _open_groups(spokes: DataFrame, found: DataFrame) -> DataFrame:
    """Members of each hub that has members outside its own component, with the components."""
    placed = (
        spokes.select(F.col("a").alias("id"), F.col("b").alias("hub"), "distance")
        .join(found, "id", "left")
        .join(found.select(F.col("id").alias("hub"), F.col("component").alias("hub_component")), "hub", "left")
        .select("hub", "id", "distance", F.coalesce("component", "id").alias("component"), F.coalesce("hub_component", "hub").alias("hub_component"))
    )
    return placed.join(placed.where("component != hub_component").select("hub").distinct(), "hub")


def _open_pairs(placed: DataFrame, sketches: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a, b`` with a common hub that lie in different components and may be within ``reach``, each once."""
    hubs = placed.groupBy("id").agg(F.collect_set("hub").alias("hubs"))  # at most one for each band
    members = placed.join(sketches.join(hubs, "id"), "id")
    a, b = members.where("component != hub_component").alias("a"), members.alias("b")
    apart = (F.col("a.component") != F.col("b.component")) & ((F.col("b.component") == F.col("b.hub_component")) | (F.col("a.id") < F.col("b.id")))
    near = F.abs(F.col("a.distance") - F.col("b.distance")) <= reach + 1e-9
    sizes = F.least("a.n_shingles", "b.n_shingles") >= (1 - reach - 1e-9) * F.greatest("a.n_shingles", "b.n_shingles")
    alike = _differing("bits", BAND_ROWS) <= most_bits(BANDS * BAND_ROWS, reach)
    very_alike = _differing("fine", FINE_WORDS) <= most_bits(64 * FINE_WORDS, reach)
    first = F.array_min(F.array_intersect("a.hubs", "b.hubs")) == F.col("a.hub")
    return (
        a.join(b, (F.col("a.hub") == F.col("b.hub")) & apart & near & sizes & alike & very_alike & first)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )


def _differing(column: str, size: int) -> Column:
    return sum(F.bit_count(F.col(f"a.{column}")[k].bitwiseXOR(F.col(f"b.{column}")[k])) for k in range(size))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    Rows that repeat both doc_id and text are reduced to one.
    """
    gone = small_side(near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct())
    kept = docs.join(gone, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
