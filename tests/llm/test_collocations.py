import random
import re
from collections import Counter, defaultdict

from vitalake.llm import collocations, phrase_graph
from vitalake.llm.collocations import phrase_counts

COLUMNS = "lang string, text string, phrase int"


def counts_by_hand(rows):
    counts = defaultdict(Counter)
    for lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, len(words) + 1):
                for k in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[k:k + n])] += 1
    return counts


def collocations_by_hand(rows, least, top):
    out = []
    for lang, count in counts_by_hand(rows).items():
        total = sum(v for p, v in count.items() if len(p) == 1)
        found = {p: v for p, v in count.items() if 2 <= len(p) <= 4 and v >= least}
        ranked = []
        for phrase, a in found.items():
            longer = [v for q, v in found.items() if len(q) > len(phrase) and 100 * v >= 80 * a
                      and any(q[k:k + len(phrase)] == phrase for k in range(len(q)))]
            if not longer:
                score, _, left, right = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]],
                                             count[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, total, -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def texts(seed, n):
    # Invented text of few words, so that phrases repeat; marks and gaps of all kinds.
    pick = random.Random(seed)
    words = ["a", "De", "la", "é", "casa", "ñu", "x-1", " b", "(c)", "𝒳"]
    gaps = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r", " ; ", "!?", "\x0b"]
    return ["".join(pick.choice(words[:pick.randint(1, 10)]) + pick.choice(gaps) for _ in range(pick.randint(0, 120)))
            for _ in range(n)]


def table(spark):
    rows = [(lang, text, 1) for lang in ("es", "und", None, "fr") for text in texts(lang or "", 50)]
    rows += [("es", None, 1), ("es", "", None), ("de", " . ", 2), ("de", "eins zwei drei vier " * 4000, 2), ("it", "solo", 1)]
    return rows, spark.createDataFrame(rows, COLUMNS)


def test_counts_of_all_phrases(spark, monkeypatch):
    rows, docs = table(spark)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 2000)
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, 3).collect()}
    count = counts_by_hand(rows[:-2] + rows[-1:])
    want = {(lang, " ".join(p)): n for lang, c in count.items() for p, n in c.items() if n >= 3 and len(p) <= 4}
    want |= {(lang, ""): sum(n for p, n in c.items() if len(p) == 1) for lang, c in count.items()}
    assert {k: v for k, v in got.items() if k[0] != "de"} == {k: v for k, v in want.items() if v and k[0] != "de"}
    assert got["de", "eins zwei drei vier"] == 4000 and got["de", "vier eins"] == 3999 and got["de", ""] == 16000


def test_ranked_phrases(spark):
    rows, docs = table(spark)
    rows = [r for r in rows if r[0] != "de"]
    got = sorted(tuple(r) for r in collocations.collocations(docs.where("lang is null or lang <> 'de'"), 5, 40).collect())
    assert got == collocations_by_hand(rows, 5, 40)
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).collect() == []


def test_edges_of_one_text():
    import numpy as np
    data = np.frombuffer(b"a b c. d e", np.uint8)
    runs = phrase_graph.Runs(data, np.array([0, len(data)]))
    assert runs.left.tolist() == [3, 2, 1, 2, 1]
