import random
import re

from tests.llm.texts import WORDS, documents, prose
from vitalake.llm.similar_documents import similar_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_hand(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    group = [doc for doc, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {(doc, len(s), g, doc == g) for (doc, _), s, g in zip(rows, sets, group)}


def changed(text, share, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(seed) if pick.random() < share else w for w in text.split())


def test_families_around_the_threshold(spark):
    """Copies of one text differ by a few words up to every tenth, so many pairs are just too different."""
    rows = []
    for family in range(4):
        base = prose(family, 250)
        rows += [(1000 * family + 500 - k, changed(base, (k % 12) / 110, k)) for k in range(70)]
    chain = prose(9, 300).split()
    rows += [(9000 + k, " ".join(chain[3 * k:3 * k + 150])) for k in range(40)]
    rows += [(9100 + k, prose(100 + k, 80)) for k in range(40)]
    for width, percent in ((3, 85), (5, 80)):
        got = [tuple(r) for r in similar_groups(documents(spark, rows), width, percent).collect()]
        want = groups_by_hand(rows, width, percent)
        assert len(got) == len(rows) and set(got) == want
        assert len({r[2] for r in want}) > 50


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Uno DOS"), (5, "uno\tdos"), (6, "dos uno"), (None, "uno dos"),
            (5, "uno dos"), (None, "x"), (None, None), (7, "a b c d e f"), (8, "é " * 3000), (9, "é " * 2000)]
    got = similar_groups(documents(spark, rows), 3, 85).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id), r.kept) for r in got) == sorted([
        ("1", 0, "1", True), ("2", 0, "2", True), ("3", 0, "3", True), ("4", 1, "4", True), ("5", 1, "4", False),
        ("6", 1, "6", True), ("None", 1, "4", False), ("5", 1, "4", False), ("None", 1, "None", True),
        ("None", 0, "None", True), ("7", 4, "7", True), ("8", 1, "8", True), ("9", 1, "8", False)])
    assert similar_groups(documents(spark, [])).collect() == []
