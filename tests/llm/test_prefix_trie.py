import hashlib
import random
from collections import defaultdict

from vitalake.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, name string"


def tree_by_hand(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    """Turn numbers run from null upwards, with gaps."""
    rows = [(conv, None if k == 0 else 3 * k, role, text, "clash")
            for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, COLUMNS)


def test_tree_of_random_conversations(spark):
    # Invented turns of one or two letters, so that many beginnings are shared.
    pick = random.Random(8)
    conversations = {c: [(pick.choice("ua"), pick.choice(["é", "b", ""])) for _ in range(pick.choice([1, 2, 3, 7, 8, 33, 70]))]
                     for c in range(60)}
    conversations |= {100 + c: [("u", "x")] * 17 for c in range(9)} | {7: [], 8: []}
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7]], "conv_id long")
    got = [tuple(r) for r in prefix_trie(table(spark, conversations), ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == tree_by_hand(conversations)


def test_nulls_ties_and_empty_table(spark):
    rows = [(1, None, None, None, "a"), (1, 2, "u", None, "a"), (2, 1, "", "", None), (2, 2, "u", "", None),
            (None, 1, "u", "lost", None), (3, 1, "u", "b", None), (3, 1, "u", "a", None), (4, 1, "u", "a", None),
            (4, 1, "u", "b", None)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {key: r.n_convs for key, r in got.items()} == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
    assert got[1, 0].parent_conv_id is None and got[1, 0].n_leaves == 2
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).collect() == []
