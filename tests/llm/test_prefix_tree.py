"""The prefix tree against a brute-force trie. The chat turns are made up for the tests."""

import hashlib
from collections import defaultdict

from tickerframe.llm.prefix_tree import coded_conversations, prefix_tree


def brute_force(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * size + sum(saved[x] for x in below[node])
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        up = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), up, len(ids), len(below[node]), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def chats():
    """Common starts of every length, copies, a long shared start, and texts that differ in the role only."""
    found = {}
    for c in range(150):
        start = [("user", f"hello {k % 3}") for k in range(c % 6)]
        found[c] = (*start, *[("assistant" if (c + k) % 2 else "user", f"é{c * k % 11}") for k in range(c % 4)])
    long = tuple(("user", f"line {k}") for k in range(90))
    return found | {200: long, 201: (*long, ("user", "more")), 202: (*long, ("user", "other")), 203: long[:70], 204: (("", ""),)}


def turn_rows(conversations):
    return [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def test_nodes_match_brute_force_in_any_number_of_ranges(spark):
    found = {c: t for c, t in chats().items() if t}
    turns = spark.createDataFrame(turn_rows(found), "conv_id long, turn long, role string, text string")
    coded = coded_conversations(turns.repartition(4))
    for size in (200_000, 100, 20):
        assert sorted(map(tuple, prefix_tree(coded, size).collect())) == brute_force(found)


def test_missing_values_and_conversations_without_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 5, "", ""), (2, 5, "", ""), (None, 1, "user", "lost")]
    coded = coded_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    kind = coded.schema["turns"].dataType.simpleString()
    both = coded.union(spark.createDataFrame([(3, []), (4, None)], f"conv_id long, turns {kind}"))
    expected = {1: (("", ""), ("user", "a")), 2: (("", ""), ("", "")), 3: (), 4: ()}
    assert sorted(map(tuple, prefix_tree(both).collect())) == brute_force(expected)
    assert prefix_tree(coded.limit(0)).count() == 0


def test_many_equal_conversations_are_one_path(spark):
    turns = spark.range(20_000).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'same' AS text")
    got = prefix_tree(coded_conversations(turns)).orderBy("depth").collect()
    ids = hashlib.sha256(",".join(map(str, range(20_000))).encode()).hexdigest()
    assert [(r.n_convs, r.n_children, r.saved_tokens) for r in got] == [(20_000, 1, 4 * 19_999), (20_000, 0, 4 * 19_999)]
    assert got[1].ends_sha256 == ids
