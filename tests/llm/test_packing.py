from collections import Counter, defaultdict

import pytest

from tests.llm.texts import documents, prose
from vitalake.llm import jobs
from vitalake.llm.near_duplicates import near_duplicate_groups
from vitalake.llm.packing import OpenBins, pack_documents, piece_texts

COLUMNS = "doc_id long, text string, source string"


def test_every_byte_has_one_place_and_copies_lie_apart(spark):
    rows = [(k, prose(k % 90, 5 + k % 60), f"s{k % 7 if k % 3 else 0}") for k in range(300)]
    rows += [(900, "x" * 5000, None), (901, "", "s1"), (902, None, "s1"), (None, "á", None), (903, "y" * 1000, "s2"), (5, rows[5][1], "s9")]
    got = pack_documents(documents(spark, rows, COLUMNS), capacity=1000).collect()
    sizes = Counter()
    for r in got:
        sizes[r.id] += r.size
    want = Counter()
    for i, text, _ in rows:
        want[i] += len((text or "").encode())
    assert sizes == want and len({(r.id, r.piece, r.bin_id, r.position) for r in got}) == len(got)
    bins, text_of = defaultdict(list), {i: t for i, t, _ in rows}
    for r in got:
        bins[r.bin_id].append(r)
    for pieces in bins.values():
        assert sum(p.size for p in pieces) <= 1000
        assert sorted(p.position for p in pieces) == list(range(len(pieces)))
        texts = [text_of[p.id] or "" for p in pieces]
        assert len(set(texts)) == len(texts)
    assert len(bins) <= 1.3 * sum(want.values()) / 1000


def test_near_copies_lie_in_different_sequences(spark, tmp_path):
    rows = [(k, prose(k, 900), "s") for k in range(12)]
    rows += [(100 + k, text + " fin", "s") for k, text, _ in rows] + [(None, prose(50, 900), "s"), (None, prose(51, 900), "s")]
    docs = documents(spark, rows, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    group = {r.doc_id: r.component_id for r in near_duplicate_groups(docs.where("doc_id is not null")).collect()}
    assert len(set(group.values())) < 20
    got = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    held = Counter((r.bin_id, group[r.doc_id]) for r in got if r.doc_id is not None)
    assert max(held.values()) == 1


def test_pieces_join_to_whole_texts(spark):
    rows = [(1, "ñandú 日本語 🙂" * 40, "s"), (2, "🙂" * 100, "s"), (3, "x" * 128, None), (4, "x" * 62, "s"), (5, None, "s"),
            (6, "á" * 300, "s"), (6, "é" * 301, "s"), (None, "aü" * 90, "s"), (7, "é" * 32, "t"), (7, "é" * 32, "t")]
    docs = documents(spark, rows, COLUMNS)
    got = piece_texts(pack_documents(docs, capacity=64).withColumnRenamed("id", "doc_id"), docs).collect()
    assert all(len(r.text.encode()) == r.size <= 64 for r in got)
    joined = defaultdict(dict)
    for r in got:
        joined[r.doc_id, r.digest][r.piece] = r.text
    texts = {(key[0], "".join(parts[k] for k in range(len(parts)))) for key, parts in joined.items()}
    assert texts == {(i, t or "") for i, t, _ in rows}
    with pytest.raises(ValueError):
        pack_documents(docs, capacity=3)


def test_the_tightest_compatible_bin_is_taken():
    bins = OpenBins(100, 130)
    assert [bins.place(70, [0]), bins.place(60, [1]), bins.place(50, [129])] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(30, [0]) == (1, 60)
    assert bins.place(30, [1, 129]) == (0, 70)
    assert bins.place(10, [129]) == (1, 90)
    assert bins.place(51, [5]) == (3, 0)


def test_no_documents(spark):
    assert pack_documents(documents(spark, [], COLUMNS)).collect() == []
