import re

import xxhash

from tests.llm.texts import documents, prose
from vitalake.llm.components import connected_components
from vitalake.llm.near_duplicates import close_pairs, near_duplicate_groups


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints, radius=3):
    group = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if bin(prints[a] ^ prints[b]).count("1") <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return [group[k] for k in range(len(ids))]


def test_groups_match_a_comparison_of_all_pairs(spark):
    base = prose(3, 600).split()
    rows = [(100 - k, " ".join(base[:k] + ["nuevo"] + base[k + 1:])) for k in range(0, 60, 3)]
    rows += [(200, "Uno DOS"), (201, "uno\tdos"), (202, ""), (203, None), (204, " \n"), (205, "É Á"), (206, prose(4, 900))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    prints = [fingerprint(t) for _, t in rows]
    groups = smallest_reachable([i for i, _ in rows], prints)
    assert got == {i: (f"{p:016x}", g) for (i, _), p, g in zip(rows, prints, groups)}
    assert len({g for _, g in got.values()}) < len(rows) - 5


def test_pairs_within_every_radius(spark):
    values = [0, 1, 3, 7, 15, 1 << 63, (1 << 63) | 1, -1 & (1 << 64) - 1, 0x0F0F0F0F0F0F0F0F, 0x0F0F0F0F0F0F0F0E]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for radius in (0, 1, 2, 3, 5):
        got = {frozenset(r) for r in close_pairs(table, radius).collect()}
        want = {frozenset((signed[a], signed[b])) for a in range(len(values)) for b in range(a)
                if bin(values[a] ^ values[b]).count("1") <= radius}
        assert got == want


def test_a_long_chain_is_one_component(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert got == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x")]
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((repr(r.doc_id), repr(r.component_id)) for r in got) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert near_duplicate_groups(documents(spark, [])).collect() == []
