"""The conversation trie against a dictionary of all beginnings. All turns are made up for the test."""

import hashlib
import random

from pricefeed.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def all_beginnings(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    ways = {path: sum(len(other) == len(path) + 1 and other[:-1] == path for other in members) for path in members}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not ways[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    ends = lambda path: hashlib.sha256(",".join(str(conv) for conv in sorted(members[path]) if len(conversations[conv]) == len(path)).encode()).hexdigest()
    return {(min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), ways[path], leaves[path], saved[path], ends(path)) for path, convs in members.items()}


def found(spark, turns, ids=None):
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    ids = None if ids is None else spark.createDataFrame([(n,) for n in ids], "conv_id long")
    rows = [tuple(row[c] for c in columns) for row in prefix_trie(spark.createDataFrame(turns, TURNS), ids).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_generated_conversations(spark):
    choice = random.Random(2)
    conversations = {}
    for n in range(50):
        start = conversations[choice.choice(list(conversations))] if n % 3 else []
        more = [(choice.choice("ua"), choice.choice(["é", "bb", "ccc"])) for _ in range(choice.choice([0, 1, 2, 3, 12]))]
        conversations[n * 3] = start[: choice.randint(0, len(start))] + more
    turns = [(conv, n, *turn) for conv, own in conversations.items() for n, turn in enumerate(own)]
    choice.shuffle(turns)
    assert found(spark, turns, conversations) == all_beginnings(conversations)


def test_odd_turns(spark):
    turns = [(2, None, "user", "hello"), (2, 5, None, None), (1, 0, "user", "hello"), (1, 0, "user", "hello"), (3, 1, "", ""), (None, 1, "user", "lost"), (4, 0, "user", "hello"), (4, 7, "", "")]
    expected = {1: [("user", "hello")] * 2, 2: [("user", "hello"), ("", "")], 3: [("", "")], 4: [("user", "hello"), ("", "")]}
    assert found(spark, turns) == all_beginnings(expected)
    assert found(spark, []) == set()
    assert found(spark, [], [7, None, 3, 3]) == all_beginnings({3: [], 7: []})
