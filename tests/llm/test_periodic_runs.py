"""Repeating runs of words against a search of every lag."""

import hashlib

import numpy as np

from pricefeed.llm.periodic_runs import run_digests, runs_of, without_runs


def every_run(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - lag:
            start = at
            while at < len(words) - lag and words[at] == words[at + lag]:
                at += 1
            if at - start + lag >= max(24, 3 * lag):
                found.setdefault((start, at - start + lag), lag)
            at += at == start
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_of_generated_texts():
    random = np.random.default_rng(1)
    for _ in range(400):
        periods = [random.integers(0, random.integers(2, 5), random.integers(1, 40)) for _ in range(random.integers(1, 6))]
        words = np.concatenate([np.resize(period, random.integers(1, len(period) * 6 + 1)) for period in periods])
        assert list(zip(*(part.tolist() for part in runs_of(words)))) == every_run(words.tolist())


def test_long_texts_of_one_word_and_of_many_runs():
    assert [part.tolist() for part in runs_of(np.zeros(300_000, int))] == [[0], [300_000], [1]]
    many = np.concatenate([np.append(np.zeros(30, int), n + 1) for n in range(10_000)])
    assert len(runs_of(many)[0]) == 10_000


def test_odd_rows(spark):
    loop = "x\ty " * 15
    rows = [(1, None), (2, " \n"), (3, "one"), (4, f"start {loop} end"), (4, f"start {loop} end"), (None, "a " * 24), (5, "a " * 23), (6, "é b c\x0bd " * 12)]
    docs = spark.createDataFrame([(*row, "user's own") for row in rows], "doc_id long, text string, runs string")
    found = {(row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed) for row in without_runs(docs).collect()}
    assert found == {
        (1, 0, (), ""), (2, 0, (), ""), (3, 1, (), "one"), (4, 32, ((1, 30, 2),), "start x y end"), (None, 24, ((0, 24, 1),), "a"),
        (5, 23, (), " ".join("a" * 23)), (6, 36, ((0, 36, 3),), "é b c d"),
    }
    assert without_runs(docs).count() == 8 and without_runs(docs.limit(0)).count() == 0


def test_run_that_repeats_most(spark):
    text = " ".join(["a b"] * 15 + ["c"] + ["d e f"] * 15 + ["g"] + ["h i"] * 15)
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (1, 3, 0, 30, 2, 15_000)
    assert row.runs_sha256 == hashlib.sha256(b"0,30,2\n31,45,3\n77,30,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d e f g h i").hexdigest()
    assert tuple(run_digests(spark.createDataFrame([(1, "")], "doc_id long, text string")).first())[1:6] == (0, None, None, None, None)
