"""Every operator on nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

import pytest

from pricefeed.llm import credentials, decontamination, hilbert_shards, licences, mixing, near_duplicates, quality, quotations, repeated_passages, vector_search

LONG = " ".join(f"word{n}" for n in range(30_000))
TEXTS = "doc_id long, text string, lang string, source string, slot long, id long, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    passage = " ".join(f"p{n}" for n in range(20))
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, "one", "en", "b"), (5, passage, "de", "b"), (5, passage, "de", "b"),
        (6, f"x {passage} y", "de", None), (7, passage.upper(), None, "a"), (None, passage, "en", "a"), (8, LONG, "en", "a"), (9, LONG + " end", "en", "a"), (10, "é😀 " * 40, "fr", "c"),
    ]
    return spark.createDataFrame([(*row, 1, 2, "x") for row in rows], TEXTS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], TEXTS)


def test_near_duplicates(odd, none):
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates.near_duplicates(odd).collect()}
    assert found[1] == (0, 1, True) and found[4] == (1, 4, True)
    assert found[5] == (16, 5, True) and found[7] == (16, 5, False) and found[9] == (29_997, 8, False)
    assert found[None][1:] == (None, True)
    left = near_duplicates.without_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(row.doc_id or 0 for row in left.collect()) == [0, 1, 2, 3, 4, 5, 8, 10]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_passages(odd, none):
    found = {(row.doc_id, row.n_removed, row.kept_text) for row in repeated_passages.without_repeats(odd, with_text=True).select("doc_id", "n_removed", "kept_text").collect()}
    assert (6, 20, "x y") in found and (5, 0, None) in found and (7, 0, None) in found
    assert (9, 30_000, "end") in found and (None, 0, None) in found and len(found) == 11
    assert repeated_passages.without_repeats(none).count() == 0


def test_shards_and_mixture(odd, none):
    rows = hilbert_shards.hilbert_shards(odd, shards=3).collect()
    assert len(rows) == 12 and len({(row.shard, row.slot) for row in rows}) == 12
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert hilbert_shards.sharded_documents(odd, shards=3).count() == 12
    assert hilbert_shards.hilbert_shards(none).count() == hilbert_shards.sharded_documents(none).count() == 0
    due = mixing.mixed(odd, block_bytes=256).collect()
    assert len([row for row in due if row.epoch == 0]) == 12
    assert all(row.release <= row.slot < row.deadline for row in due)
    assert {row.doc_id for row in mixing.mixed_documents(odd).collect()} == {None, *range(1, 11)}
    assert mixing.mixed(none).count() == mixing.mixed_documents(none).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x", -7, "mine"), (2, None, None, None, None, None)], "doc_id long, text string, lang string, source string, size long, text_hash string")
    found = hilbert_shards.sharded_documents(docs, shards=2)
    assert found.columns == [*docs.columns, "shard", "curve"]
    assert {(row.doc_id, row.size, row.text_hash) for row in found.collect()} == {(1, -7, "mine"), (2, None, None)}


def test_schedule_stays_within_a_block():
    slots = [36, 20, 7, 1]
    taken = [[] for _ in slots]
    for source, block, slot, *_ in mixing.schedule(enumerate(slots), 64):
        assert block == len(taken[source])
        taken[source].append(slot)
    assert sorted(sum(taken, [])) == list(range(64))
    for share, own in zip(slots, taken):
        for now in range(65):
            assert abs(sum(slot < now for slot in own) - now * share / 64) < 1


def test_weights_hold_for_small_and_many_sources(spark):
    large = [(n, "x" * 999, "large") for n in range(9_000)]
    small = [(10_000 + n, "y" * 9, f"small{n}") for n in range(1_500)]
    docs = spark.createDataFrame(large + small, "doc_id long, text string, source string")
    due = mixing.mixed(docs, block_bytes=1000).collect()
    assert len(due) == len({row.slot for row in due}) == 10_500
    asked = mixing.mixed(docs, {"large": 0.9, "small7": 0.1}, block_bytes=1000).groupBy("source").count().collect()
    assert {row["count"] for row in asked if row.source not in ("large", "small7")} == {1}
    assert {row.source: row["count"] for row in asked if row.source in ("large", "small7")} == {"large": 9_000, "small7": 1_000}


def test_decontamination(spark, odd, none):
    items = spark.createDataFrame([(1, " ".join(f"p{n}" for n in range(20))), (2, None), (3, "one"), (None, "a b c d e f")], "item_id long, text string")
    words = "the quick harbour opens at dawn and every captain brings a silver lantern home".split()
    asked = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    reworded = " ".join(words[:5] + ["nearly"] + words[6:])
    docs = spark.createDataFrame([(1, f"before that {reworded} and after"), (2, "quite another text about ships"), (3, None)], "doc_id long, text string")
    assert [(row.doc_id, row.item_id) for row in decontamination.benchmark_matches(docs, asked).collect()] == [(1, 7)]
    assert {row.item_id for row in decontamination.benchmark_matches(odd, items).collect()} <= {1}
    assert decontamination.benchmark_matches(none, items).count() == 0
    assert decontamination.without_benchmark(odd, items.limit(0)).count() == 12


def test_copied_questions_and_short_items(spark):
    # Made-up items; the documents copy the first one without its last words, and the short ones as a whole.
    item = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("st", "nd", "rf", "lk", "mp", "x", "z", "t", "b")]
    filler = [f"{a}{b}" for a in ("gru", "hin", "jol") for b in ("st", "nd", "rf", "lk", "mp", "x", "z", "t", "b")]
    before, after = " ".join(filler[:14]), " ".join(filler[14:])
    asked = [(1, " ".join(item)), (2, "What is 12 + 35?"), (3, "水はなぜ青いのですか。"), (4, "Who wrote Hamlet?")]
    texts = [" ".join(item[:49]), "what is 12 + 35", "では、水はなぜ青いのですか？さて", "Who wrote Hamlet", "what is 12 + 36", "what is 12 - 35", "水はなぜ赤いのですか", " ".join(item[:10])]
    docs = spark.createDataFrame([(n, f"{before} {text} {after}") for n, text in enumerate(texts, 1)], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(asked, "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_longest_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 2, 4], [9, 1, 2, 2, 9, 4]) == 4
    assert decontamination.common_subsequence([1], []) == 0


def test_quality(spark, odd, none):
    labels = spark.createDataFrame([(2, 1, None), (None, 1, 0), (4, None, 0)], "doc_id long, quality int, toxic int")
    assert quality.good_documents(odd, labels).count() == 12
    assert quality.score_documents(none, labels).count() == 0
    # Made up for the test: good texts name fruit, bad ones hold an insult or are shouted.
    fruit = "apple pear plum cherry grape melon fig lime".split()
    text = lambda n: " ".join(fruit[(n * 7 + k) % 8] for k in range(12 + n % 5))
    rows = [(n, text(n) + (" dolt" if n % 4 == 1 else ""), "en", "a") for n in range(400)]
    rows = [(n, text_.upper() + "!!!" if n % 4 == 2 else text_, *rest) for n, text_, *rest in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame([(n, int(n % 4 != 2), int(n % 4 == 1)) for n in range(200)], "doc_id long, quality int, toxic int")
    held = quality.score_documents(docs, known).where("doc_id >= 200").collect()
    assert sum(row.kept == (row.doc_id % 4 in (0, 3)) for row in held) >= 190


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (None, [1.0, 1.0]), (100, [-0.1, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, k=2).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 786432), (0, 2, 2, 786432), (100, 1, 7, 0), (100, 2, 1, -52736)]
    assert vector_search.nearest_vectors(vectors.limit(0)).count() == 0


def test_credentials(spark, odd, none):
    # Made up for the test: none of these is a real credential.
    rows = [(1, "secret: token: abcdefghijklmnop"), (2, "é😀 TOKEN='abcdefghijklmnop'"), (3, "write to a@b.example"), (4, "a@b.example password=abcdefghijkl"), (5, "a@b.example" + " " * 300 + "password=abcdefghijkl")]
    found = {row.doc_id: row.spans for row in credentials.credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "", 2: "assign:3:26", 3: "", 4: "account:0:11,assign:12:33", 5: "assign:311:332"}
    assert credentials.credentials(odd).count() == 12 and credentials.credentials(none).count() == 0


def test_long_parts_of_credentials(spark):
    # Made up for the test: none of these is a real credential.
    token = "Ab1" * 270
    rows = [(1, f"{token} https://a.example"), (2, f"{token}{' ' * 201}https://a.example"), (3, f"a@b.example{' ' * 200}{token}"), (4, f"https://a.example/{'x/' * 300}?token=abcdefghijklmnop&{'y/' * 300}")]
    found = {row.doc_id: row.spans for row in credentials.credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == "mixed:0:810,endpoint:811:828" and found[2] == "" and found[3] == "account:0:11,mixed:211:1021"
    assert "endpoint:0:" in found[4]


def test_licences(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x = 1"), (3, "a/b/d.py", "# SPDX-License-Identifier: GPL-3.0-or-later\nx = 1"),
        (4, "e/f.py", "the licence of the poet"), (5, None, None), (6, "a/b/LICENSE", "Licensed under CC BY 4.0."), (7, "top.py", ""),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, text string")
    found = {row.file_id: (row.licence, row.licensed_by) for row in licences.file_licences(files).collect()}
    assert found == {1: ("MIT", "a/LICENSE"), 2: ("CC-BY-4.0", "a/b/LICENSE"), 3: ("GPL-3.0", "a/b/d.py"), 4: (None, None), 5: (None, None), 6: ("CC-BY-4.0", "a/b/LICENSE"), 7: (None, None)}
    assert licences.file_licences(files.limit(0)).count() == 0


def test_full_licence_texts(spark):
    import textwrap

    known = {}
    for name, text in licences.TEXTS:
        known.setdefault(name, text)
    wrapped = lambda name, mark="": textwrap.fill(known[name], 70, initial_indent=mark, subsequent_indent=mark)
    owner = "Copyright (c) 2019 Ada Example\n\n"
    rows = [(n, f"{name}/LICENSE", owner + wrapped(name)) for n, name in enumerate(["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])]
    rows += [(10, "BSD-3-Clause/src/a.c", "int a;"), (11, "x/a.py", "#!/bin/python\n" + wrapped("Apache-2.0", "# ") + "\n\nimport os\n"), (12, "x/b.c", "/*\n" + wrapped("GPL-3.0", " * ") + "\n */\nint b;")]
    rows += [(13, "y/COPYING", "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n" + "Other terms follow here.\n" * 50), (14, "x/c.c", "int c;\n" * 9)]
    found = {row.file_id: row.licence for row in licences.file_licences(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert found == {0: "MIT", 1: "ISC", 2: "BSD-2-Clause", 3: "BSD-3-Clause", 10: "BSD-3-Clause", 11: "Apache-2.0", 12: "GPL-3.0", 13: "GPL-3.0", 14: None}


def test_quotations(spark):
    # Made-up mails.
    rows = [
        (1, 1, "Shall we meet?\nAt noon?"), (1, 2, "> Shall we meet?\n> At noon?\nYes."), (1, 3, ">> Shall we meet?\n>> At noon?\n> Yes.\nFine."), (1, 4, "> never said\nHello"),
        (2, 1, "> Shall we meet?\n> At noon?\nOther thread"), (1, 5, None), (None, 6, "Yes."), (1, 7, "> Shall  we meet? At noon?\nToo late."),
    ]
    found = conversations = quotations.conversations_from_quotes(spark.createDataFrame(rows, "thread long, message long, text string"))
    found = {(row.thread, row.message): (row.reply_to, row.start, row.depth, row.own_text) for row in conversations.collect()}
    assert found[1, 2] == (1, 1, 1, "Yes.") and found[1, 3] == (2, 1, 2, "Fine.") and found[1, 7] == (1, 1, 1, "Too late.")
    assert found[1, 4] == (None, 4, 0, "Hello") and found[2, 1][0] is None and found[1, 5][3] is None and len(found) == 8
    assert quotations.conversations_from_quotes(conversations.select("thread", "message", conversations.own_text.alias("text")).limit(0)).count() == 0


def test_quotes_of_parts(spark):
    # Made-up mails.
    first = "Dear all,\nthe boat leaves at seven.\n\nPlease bring warm clothes and a lamp.\nWho has the key to the shed?"
    rows = [
        (1, 1, first), (1, 2, "Dear all,\nI shall be late, do not wait for me."), (1, 3, "> Who has the key to the shed?\nI have."),
        (1, 4, "> the boat leaves at seven.\nFine.\n> Please bring warm clothes and a lamp.\nI will."), (1, 5, "> Please bring warm clothes\n> and a lamp. Who has the key to the shed?\nNot me."),
        (1, 6, "> Dear all,\n> I shall be late, do not wait for me.\n> [...]\nPity."),
    ]
    found = quotations.conversations_from_quotes(spark.createDataFrame(rows, "thread long, message long, text string")).collect()
    assert {row.message: row.reply_to for row in found} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 2}


def test_hilbert_curve_visits_neighbours():
    import numpy as np

    points = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    index = hilbert_shards.hilbert_index(list(points), 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[:, np.argsort(index)], axis=1)).sum(axis=0) == 1).all()


def test_against_brute_force(spark):
    """Near-duplicates and repeated passages of generated texts with copies and edits."""
    import numpy as np

    random = np.random.default_rng(3)
    texts = [random.choice(["a", "b", "c", "d", "the", "of"], 60).tolist() for _ in range(30)]
    for _ in range(50):
        text = list(texts[random.integers(len(texts))])
        for _ in range(random.integers(0, 6)):
            text[random.integers(60)] = f"w{random.integers(1000)}"
        texts.append(text)
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")

    sets = [set(zip(text, text[1:])) for text in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs, 2).collect()} == dict(enumerate(component))

    first, removed = {}, {}
    for n, text in enumerate(texts):
        covered = set()
        for k in range(len(text) - 12):
            if first.setdefault(tuple(text[k : k + 13]), n) < n:
                covered.update(range(k, k + 13))
        removed[n] = len(covered)
    assert {row.doc_id: row.n_removed for row in repeated_passages.without_repeats(docs).collect()} == removed
