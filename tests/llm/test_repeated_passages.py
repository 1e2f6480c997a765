import re

import pytest

from tests.llm.texts import documents, prose
from vitalake.llm.repeated_bytes import strip_repeated_bytes
from vitalake.llm.repeated_words import strip_repeated_words

WINDOW = 50


def reference(rows, split, join):
    """What stays of each row if every window is looked up in all smaller documents."""
    items = [(i, split(t or "")) for i, t in rows]
    first = {}
    for i, symbols in items:
        for p in range(len(symbols) - WINDOW + 1 if i is not None else 0):
            key = tuple(symbols[p:p + WINDOW])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, symbols in items:
        gone = [False] * len(symbols)
        for p in range(len(symbols) - WINDOW + 1 if i is not None else 0):
            if first[tuple(symbols[p:p + WINDOW])] < i:
                gone[p:p + WINDOW] = [True] * WINDOW
        out.append((i, sum(gone), join([s for s, g in zip(symbols, gone) if not g])))
    return sorted(out, key=repr)


def rows_with_repeats():
    passage, other = prose(1, 120), prose(2, 70)
    return [(1, prose(10, 30) + " " + passage), (2, passage + " " + prose(11, 80)), (3, passage), (4, passage),
            (5, "á" * 80 + passage[:200] + " " + other), (6, other[3:] + "é" * 70 + "á" * 60), (7, "á" * 61),
            (8, None), (9, ""), (10, " \n "), (11, "tan " * 90), (12, "tan " * 70), (12, passage), (12, other),
            (12, other), (None, passage), (None, None), (-3, other[:180]), (20, prose(5, 4000)), (21, prose(5, 3000))]


def test_bytes_match_a_lookup_of_every_window(spark):
    rows = rows_with_repeats()
    got = strip_repeated_bytes(documents(spark, rows)).select("doc_id", "n_removed", "kept").collect()
    want = reference(rows, lambda t: list(t.encode()), bytes)
    assert sorted([(i, n, bytes(k)) for i, n, k in got], key=repr) == want


def test_words_match_a_lookup_of_every_window(spark):
    rows = rows_with_repeats()
    got = strip_repeated_words(documents(spark, rows)).select("doc_id", "n_removed", "kept").collect()
    want = reference(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), " ".join)
    assert sorted(map(tuple, got), key=repr) == want


def test_whole_characters_stay_readable(spark):
    rows = [(1, "x" + "é" * 60), (2, "é" * 60 + "y")]
    out = strip_repeated_bytes(documents(spark, rows), window=51, characters=True).collect()
    assert [bytes(r.kept).decode() for r in sorted(out)] == ["x" + "é" * 60, "y"]


@pytest.mark.parametrize("strip", [strip_repeated_bytes, strip_repeated_words])
def test_other_columns_pass_and_result_names_win(spark, strip):
    docs = documents(spark, [(1, "a b", "x", 5, 6)], "doc_id long, text string, kept string, id int, ranges int")
    row = strip(docs).collect()[0].asDict()
    assert (row["doc_id"], row["id"], row["ranges"], row["n_removed"]) == (1, 5, 6, 0)
    assert bytes(row["kept"], "utf8") == b"a b" if isinstance(row["kept"], str) else bytes(row["kept"]) == b"a b"


@pytest.mark.parametrize("strip", [strip_repeated_bytes, strip_repeated_words])
def test_no_documents(spark, strip):
    assert strip(documents(spark, [])).collect() == []
