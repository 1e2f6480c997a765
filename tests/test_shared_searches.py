"""Searches by blocks of queries against NumPy and plain Python, with copies on both sides."""

import math
from collections import Counter

import numpy as np

from vitalake.operators import lexical_search


def test_ranked_words_in_small_blocks(spark):
    pick = np.random.default_rng(5)
    texts = {f"c{k:04d}": [f"w{x}" for x in pick.zipf(1.5, pick.integers(1, 9)) % 20] for k in range(300)}
    asked = {k: [f"w{x}" for x in pick.integers(0, 25, pick.integers(0, 5))] for k in range(40)}
    chunks = spark.createDataFrame(list(texts.items()), "chunk_id string, palabras array<string>")
    questions = spark.createDataFrame(list(asked.items()), "id_pregunta long, palabras array<string>")
    mean = lexical_search.mean_words(chunks)
    words = lexical_search.weighted_words(questions, chunks)
    got = {(r.id_pregunta, r.puesto, r.chunk_id) for r in lexical_search.ranked_by_words(words, chunks, 4, mean, 7).collect()}

    found_in = Counter(w for t in texts.values() for w in set(t))
    want = set()
    for q, ws in asked.items():
        scores = {}
        for c, t in texts.items():
            damped = 1.2 * (0.25 + 0.75 * len(t) / mean)
            scores[c] = round(sum(math.log(1 + (300 - found_in[w] + 0.5) / (found_in[w] + 0.5)) * 2.2 * t.count(w) / (t.count(w) + damped)
                                  for w in sorted(set(ws)) if w in found_in), 6)
        best = sorted((c for c in scores if scores[c] > 0), key=lambda c: (-scores[c], c))[:4]
        want |= {(q, place + 1, c) for place, c in enumerate(best)}
    assert got == want
