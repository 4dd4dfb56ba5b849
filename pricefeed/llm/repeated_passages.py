"""Removal of passages that an earlier document already has, by recompressed texts.

Recompression replaces neighbouring symbols of a text by one new symbol, round
by round. A hash of each symbol puts it on the left or the right side, and a left
symbol followed by a right one becomes a pair. A pair's name is a fingerprint of
its parts, so equal pairs have equal names in every task. What happens at one
place depends on a few words around it only: inside equal passages the same
symbols arise, wherever the passages stand. Runs of one symbol stay unpaired,
and all their places yield one name.

Every window of consecutive words is named after the highest symbol boundary in
its interior, with the few words around it; of equally high ones, the one with
the smallest fingerprint. Equal windows have equal names, and there are far
fewer names than windows. Names that several documents share reveal where repeats
can be, and only the windows there are compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.scratch import scratch_tables, settled
from pricefeed.llm.words import Words, chain, lists, mix, sliced, u64, words

#: Rounds of pairing, and the words around a boundary that decide how many rounds it lasts and name it.
ROUNDS, AROUND = 2, 6


def boundary_heights(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, after how many rounds a symbol still begins there."""
    height = np.zeros(len(names), np.int64)
    at, symbols = np.arange(len(names)), names
    for turn in range(1, ROUNDS + 1):
        left = (mix(symbols + u64(turn)) & u64(1)).astype(bool)
        paired = np.zeros(len(at), bool)
        paired[:-1] = left[:-1] & ~left[1:] & (text[at[:-1]] == text[at[1:]])
        begins = np.ones(len(at), bool)
        begins[1:] = ~paired[:-1]
        symbols = symbols.copy()
        symbols[:-1][paired[:-1]] = chain(symbols[:-1][paired[:-1]], symbols[1:][paired[:-1]])
        at, symbols = at[begins], symbols[begins]
        height[at] = turn
    return height


def _runs(names: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each ``size`` consecutive words."""
    out = names[: len(names) - size + 1]
    for k in range(1, size):
        out = chain(out, names[k : len(names) - size + 1 + k])
    return out


def window_names(found: Words, names: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every window of ``window`` words that lies in one text."""
    if len(names) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = found.text
    height = boundary_heights(names, text)[AROUND // 2 : len(names) - AROUND + 1 + AROUND // 2]
    order = ((ROUNDS - height).astype(np.uint64) << u64(62)) | (_runs(names, AROUND) >> u64(2))
    count = len(names) - window + 1
    least = order[:count].copy()
    for k in range(1, window - AROUND + 1):
        np.minimum(least, order[k : k + count], out=least)
    start = np.flatnonzero(text[:count] == text[window - 1 :])
    return start, least[start]


def joined_words(found: Words, keep: np.ndarray) -> list[bytes]:
    """For each text, its words where ``keep`` holds, with one space between them."""
    start, length = found.start[keep], (found.end - found.start)[keep] + 1
    stop = np.cumsum(length)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - stop + length, length)
    out = np.append(found.data, np.uint8(32))[source]
    out[stop - 1] = 32
    cut = np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(keep)])[found.first]].tolist()
    return [out[a : max(a, b - 1)].tobytes() for a, b in zip(cut, cut[1:])]


def _hashes(texts: list[bytes]) -> list[str]:
    return [hashlib.sha256(text).hexdigest() for text in texts]


def _surveyed(window: int):
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"))
        names = found.names()
        start, marks = window_names(found, names, window)
        text = found.text[start] if len(start) else start
        order = np.lexsort((marks, text))
        marks, text = marks[order], text[order]
        new = np.ones(len(marks), bool)
        new[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
        whole = joined_words(found, np.ones(len(names), bool))
        hashes = _hashes(whole)
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.diff(found.first)),
            "kept_sha256": pa.array(hashes, pa.string()),
            "marks": lists(marks[new].view(np.int64), np.searchsorted(text[new], np.arange(batch.num_rows + 1))),
        })

    return rows


def _suspected(window: int):
    """Windows whose name is among the document's ``shared`` ones."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"))
        names = found.names()
        start, marks = window_names(found, names, window)
        text = found.text[start] if len(start) else start
        shared = batch.column("shared")
        owner = np.repeat(np.arange(batch.num_rows), shared.value_lengths().to_numpy(zero_copy_only=False))
        wanted = chain(shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64), owner.astype(np.uint64))
        hit = np.isin(chain(marks, text.astype(np.uint64)), wanted)
        start, text = start[hit], text[hit]
        full = _runs(names, window)[start] if len(start) else np.zeros(0, np.uint64)
        return pa.record_batch({
            "passage": pa.array(full.view(np.int64)),
            "doc_id": batch.column("doc_id").take(pa.array(text)),
            "start": pa.array((start - found.first[text]).astype(np.int32)),
        })

    return rows


def _cut(window: int):
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"))
        starts = batch.column("starts")
        owner = np.repeat(np.arange(batch.num_rows), starts.value_lengths().to_numpy(zero_copy_only=False))
        at = starts.flatten().to_numpy(zero_copy_only=False) + found.first[owner]
        change = np.bincount(at, minlength=len(found.start) + 1) - np.bincount(at + window, minlength=len(found.start) + 1)
        keep = np.cumsum(change)[: len(found.start)] == 0
        kept = joined_words(found, keep)
        whole = joined_words(found, np.ones(len(keep), bool))
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "kept_sha256": pa.array(_hashes(whole), pa.string()),
            "n_removed": pa.array(np.diff(np.concatenate([[0], np.cumsum(~keep)])[found.first])),
            "cut_sha256": pa.array(_hashes(kept), pa.string()),
            "kept_text": pa.array([text.decode() for text in kept], pa.string()),
        })

    return rows


def without_repeats(docs: DataFrame, window: int = 13, with_text: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for each row of ``docs``.

    Removed is each word in a run of ``window`` words that also begins in a
    document with a smaller doc_id. Words are split at ASCII white space; a null
    text has none. ``kept_sha256`` is of the kept words with a space between
    them. ``with_text`` adds them as ``kept_text``, null where nothing was
    removed. Rows without a doc_id are left whole and ignored by the others.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        with scratch_tables(docs.sparkSession) as brief:
            marked = brief(texts.mapInArrow(sliced(_surveyed(window)), "doc_id long, n_words long, kept_sha256 string, marks array<long>"))
            survey = store(marked.drop("marks"))
            known = marked.where(f"doc_id is not null and n_words >= {window}")
            wholes = store(known.groupBy("kept_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
            firsts = known.join(wholes, "kept_sha256").where("doc_id = first_id")
            names = firsts.select("doc_id", F.explode("marks").alias("name"))
            common = names.groupBy("name").count().where("count > 1").select("name")
            shared = names.join(common, "name").groupBy("doc_id").agg(F.collect_set("name").alias("shared"))
            shared = store(shared)
        suspects = store(texts.join(shared, "doc_id"))

        passages = store(suspects.mapInArrow(sliced(_suspected(window)), "passage long, doc_id long, start int"))
        sources = passages.groupBy("passage").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
        repeats = passages.join(sources.drop("last"), "passage").where("doc_id > source")
        repeats = store(repeats.groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
        cut = suspects.join(repeats, "doc_id").select("doc_id", "text", "starts").mapInArrow(
            sliced(_cut(window)), "doc_id long, kept_sha256 string, n_removed long, cut_sha256 string, kept_text string"
        )
        if not with_text:
            cut = cut.drop("kept_text")
        cut = store(cut.distinct())

        copies = wholes.where("n > 1").select("kept_sha256", "first_id")
        copied = F.col("doc_id") > F.col("first_id")
        result = survey.join(copies, "kept_sha256", "left").join(cut, ["doc_id", "kept_sha256"], "left").select(
            "doc_id", "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "kept_sha256")).alias("kept_sha256"),
            *([F.when(copied, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text")] if with_text else []),
        )
        return settled(result)
