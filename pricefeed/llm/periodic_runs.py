"""Runs of words that repeat with a fixed period, such as looping generated text.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, at least :data:`MIN_WORDS` long and :data:`MIN_TIMES` periods long,
that no neighbouring word extends. In such a run the text equals itself shifted
by the period over a minimum number of words. So the search indexes k-grams of
the length that this overlap guarantees, lists where a k-gram occurs again within
the same document, and extends each such pair along its diagonal, the lag.

Lags are searched by scale: for lags from k to 2k every run holds a k-gram that
begins at a multiple of k, and all its later occurrences in reach together are at
most as many as the document has words. Neighbouring pairs of one lag are merged
into the furthest stretch they cover before anything is extended, so no stretch
is extended twice and even a text of one repeated word costs about n log n steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.words import chain, lists, sliced, words

#: A run has this many words at least, and repeats its period this often.
MIN_WORDS, MIN_TIMES = 24, 3
#: Words over which every run equals itself shifted: 24 - 8 for a period of 8, more for any other.
LEAST_OVERLAP = 16
#: The shortest k-grams; they serve all lags below 16.
SHORTEST = 8


def runs_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, length, period`` of all runs in a text given as one number for each word, by start and period."""
    n, found, names, size = len(ids), [], [ids], 1
    while 2 * size <= n:
        pairs = names[-1][:-size] * (int(names[-1].max()) + 1) + names[-1][size:]
        distinct, name = np.unique(pairs, return_inverse=True)
        size *= 2
        if size >= SHORTEST:
            found.append(_stretches(name, names, size, n))
        if len(distinct) == len(pairs) or (size >= SHORTEST and 2 * size * MIN_TIMES > n):
            break
        names.append(name)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, lag = (np.concatenate(part) for part in zip(*found))
    long = end - start >= np.maximum(MIN_WORDS, MIN_TIMES * lag)
    start, end, lag = start[long], end[long], lag[long]
    order = np.lexsort((lag, end, start))  # multiples of a period cover the same words: the smallest one stays
    start, end, lag = start[order], end[order], lag[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    order = np.lexsort((lag[new], start[new]))
    return start[new][order], (end - start)[new][order], lag[new][order]


def _stretches(name: np.ndarray, shorter: list[np.ndarray], size: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, lag`` of stretches that equal themselves shifted by a lag of this scale.

    ``name`` names the ``size``-gram at each word, ``shorter`` those of 1, 2, 4 ... words.
    """
    least = 1 if size == SHORTEST else size
    places = np.sort(name * n + np.arange(len(name)))
    seed = np.arange(0, len(name), size)
    first = np.searchsorted(places, name[seed] * n + np.minimum(seed + least, n - 1))
    last = np.searchsorted(places, name[seed] * n + np.minimum(seed + 2 * size, n))
    count = np.maximum(last - first, 0)
    at = np.repeat(seed, count)
    lag = places[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())] % n - at
    at, lag = at[lag > 0], lag[lag > 0]

    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    opens = np.ones(len(at), bool)
    opens[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + size)
    start, lag = at[opens], lag[opens]
    end = at[np.append(np.flatnonzero(opens)[1:], len(at)) - 1] + size if len(at) else at
    for level in range(len(shorter) - 1, -1, -1):
        step, grams = 1 << level, shorter[level]
        more = np.flatnonzero(end + lag + step <= n)
        more = more[grams[end[more]] == grams[end[more] + lag[more]]]
        end[more] += step
        more = np.flatnonzero(start >= step)
        more = more[grams[start[more] - step] == grams[start[more] - step + lag[more]]]
        start[more] -= step
    return start, end + lag, lag


def _suspects(texts: pa.Array) -> np.ndarray:
    """Whether each text holds some :data:`LEAST_OVERLAP` words twice; only those can have runs."""
    found = words(texts)
    grams, text = found.names(), found.text
    step = 1
    while step < LEAST_OVERLAP and len(grams) > step:
        grams, step = chain(grams[:-step], grams[step:]), 2 * step
    suspect = np.zeros(len(texts), bool)
    if step == LEAST_OVERLAP:
        inside = np.flatnonzero(text[: len(grams)] == text[step - 1 :])
        keys = chain(grams[inside], text[inside].astype(np.uint64))
        order = np.argsort(keys)
        suspect[text[inside[order[1:][keys[order[1:]] == keys[order[:-1]]]]]] = True
    return suspect


def _collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    suspect, count, out, found = _suspects(texts), [], [], []
    for text, check in zip(texts.cast(pa.binary()), suspect):
        own = (text.as_py() or b"").split()
        count.append(len(own))
        runs = ()
        if check:
            number = {word: n for n, word in enumerate(dict.fromkeys(own))}
            start, length, period = runs = runs_of(np.fromiter(map(number.__getitem__, own), np.int64, len(own)))
            change = np.bincount(start + period, minlength=len(own) + 1) - np.bincount(start + length, minlength=len(own) + 1)
            own = [own[n] for n in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        found.append(np.array(runs, np.int64).reshape(3, -1))
        out.append(b" ".join(own))
    parts = pa.StructArray.from_arrays([pa.array(part) for part in np.concatenate(found, axis=1)], ["start", "length", "period"])
    first = np.cumsum([0] + [part.shape[1] for part in found])
    return pa.record_batch({
        "doc_id": batch.column("doc_id"),
        "n_words": pa.array(count, pa.int64()),
        "runs": lists(parts, first),
        "collapsed": pa.array(out, pa.binary()).cast(pa.string()),
    })


def without_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest
    ``period`` of every run, by start and period. ``collapsed`` is the text with
    only the first period of each run left and one space between words. Words are
    split at ASCII white space. A null or empty text has no words, no runs and an
    empty ``collapsed``. Rows are handled one by one: ids may be null or repeated.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return texts.mapInArrow(sliced(_collapsed), f"doc_id long, n_words long, runs {runs}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One narrow row for each row of ``docs``: its number of runs, the one that repeats most, and hashes of the rest.

    The run that repeats most has the greatest length in periods; ties go to the
    smallest start, then period. Without runs its columns are null.
    """
    more = "(a, b) -> cast(sign(b.length * a.period - a.length * b.period) * 4 + sign(a.start - b.start) * 2 + sign(a.period - b.period) as int)"
    best = F.get(F.expr(f"array_sort(runs, {more})"), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return without_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
