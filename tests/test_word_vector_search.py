"""Citations and recall against a plain Python version of the same search."""

import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import sf_dir
from vitalake.operators import word_vectors
from vitalake.operators.mentions import term_mentions
from vitalake.plans import retrieval_jobs as rj
from vitalake.plans import search_jobs

SMALL = sf_dir("sf0.001")


def folded(text):
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


class Search:
    """All chunks in order of file and number, ranked by rounded distance."""

    def __init__(self, spark):
        self.vectors = {r.termino: np.array(r.vector, dtype=float)
                        for r in spark.read.parquet(f"{SMALL}/vectores_termino.parquet").collect()}
        rows = sorted(rj.markdown_chunks(spark, SMALL).collect(), key=lambda r: (r.archivo, r.chunk_no))
        units = [self.unit(r.texto) for r in rows]
        self.chunks = [r for r, u in zip(rows, units) if u is not None]
        self.matrix = np.array([u for u in units if u is not None])

    def unit(self, text):
        total = sum((self.vectors[w] for w in re.findall(r"[^\W_]+", folded(text)) if w in self.vectors), np.zeros(24))
        return total / np.linalg.norm(total) if total.any() else None

    def nearest(self, unit, k=15):
        dist = np.round(((self.matrix - unit) ** 2).sum(axis=1), 6)
        return [(dist[i], self.chunks[i]) for i in np.argsort(dist, kind="stable")[:k]]


@pytest.fixture(scope="module")
def search(spark):
    return Search(spark)


def test_citations(spark, search, out_dir):
    terms = {r.id_pregunta: r.terminos for r in rj.domain_terms(spark, SMALL).collect()}
    refused = {r.id_pregunta for r in rj.noise_gate(spark, SMALL).where("rechazada").collect()}
    bonus = {r.archivo: r.bono for r in spark.read.parquet(f"{SMALL}/bonos_fuente.parquet").collect()}
    cited = defaultdict(list)
    for q in spark.read.parquet(f"{SMALL}/preguntas.parquet").collect():
        unit = search.unit(q.pregunta)
        if unit is None or q.id_pregunta in refused:
            continue
        passing = []
        for place, (d, chunk) in enumerate(search.nearest(unit)):
            flagged = any(t in folded(chunk.texto) for t in terms[q.id_pregunta])
            adjusted = max(0.0, d - bonus.get(chunk.archivo, 0.0)) if flagged else d
            if adjusted <= (1.7 if flagged else 1.15):
                passing.append((adjusted, place, d, chunk.archivo))
        if passing:
            _, _, d, archivo = min(passing)
            cited[archivo].append(round(100 * round(1 / (1 + max(0.01, d)), 2)))
    want = {r.archivo: (len(cited[r.archivo]), pytest.approx(np.mean(cited[r.archivo])) if cited[r.archivo] else None)
            for r in rj.scan_markdown(spark, SMALL).collect()}
    got = {r.archivo: (r.citas, r.confianza_media) for r in rj.answer_citations(spark, SMALL, out_dir).collect()}
    assert sum(n for n, _ in got.values()) > 0
    assert got == want


def test_recall(spark, search, out_dir):
    ranks = []
    for chunk in search.chunks:
        question = re.search(r"¿[^?]*\?", chunk.texto)
        unit = search.unit(question[0]) if question else None
        if unit is not None:
            found = [c for _, c in search.nearest(unit)]
            ranks.append(found.index(chunk) + 1 if chunk in found else 99)
    want = [(k, len(ranks), sum(r <= k for r in ranks), sum(r <= k for r in ranks) / len(ranks)) for k in (1, 3, 15)]
    assert [tuple(r) for r in rj.retrieval_recall(spark, SMALL, out_dir).orderBy("k").collect()] == want


def test_words_and_vectors_together(spark, search):
    files = rj.markdown_chunks(spark, SMALL).collect()
    chunks = sorted(((r.archivo, r.chunk_no, re.findall(r"[^\W_]+", folded(r.texto))) for r in files), key=lambda c: c[:2])
    mean = sum(len(c[2]) for c in chunks) / len(chunks)
    found_in = defaultdict(int)
    for _, _, words in chunks:
        for w in set(words):
            found_in[w] += 1
    want = set()
    for q in spark.read.parquet(f"{SMALL}/preguntas.parquet").collect():
        scores = {}
        for archivo, number, words in chunks:
            score = 0
            for w in set(re.findall(r"[^\W_]+", folded(q.pregunta))) & set(words):
                weight = math.log(1 + (len(chunks) - found_in[w] + 0.5) / (found_in[w] + 0.5))
                f = words.count(w)
                score += weight * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
            scores[archivo, number] = round(score, 6)
        by_words = sorted((key for key in scores if scores[key] > 0), key=lambda key: (-scores[key], key))[:15]
        unit = search.unit(q.pregunta)
        by_meaning = [] if unit is None else [(c.archivo, c.chunk_no) for _, c in search.nearest(unit)]
        fused = defaultdict(float)
        for ranked in (by_words, by_meaning):
            for place, key in enumerate(ranked):
                fused[key] += 1 / (61 + place)
        best = sorted(fused, key=lambda key: (-round(fused[key], 6), key))[:15]
        want |= {(q.id_pregunta, k + 1, *key, scores[key], round(fused[key], 6)) for k, key in enumerate(best)}
    got = {tuple(r) for r in search_jobs.hybrid_search(spark, SMALL).collect()}
    assert len(got) > 100
    # The last decimal of a sum may differ with the order of its parts.
    assert {r[:4] for r in got} == {r[:4] for r in want}
    near = {r[:4]: r[4:] for r in want}
    assert all(np.allclose(r[4:], near[r[:4]], atol=2e-6) for r in got)


def test_topics(spark, out_dir):
    texts = [(r.archivo, r.chunk_no, folded(r.texto)) for r in rj.markdown_chunks(spark, SMALL).collect()]
    asked = {r.id_pregunta: r.terminos for r in rj.domain_terms(spark, SMALL).collect()}
    answers = rj.answer_questions(spark, SMALL, out_dir, rj.stored_encoder(spark, SMALL))
    uncited = {r.id_pregunta for r in answers.where("archivo is null").collect()}
    got = {r.termino: r for r in search_jobs.topic_coverage(spark, SMALL, out_dir).collect()}
    terms = [r.termino for r in spark.read.parquet(f"{SMALL}/vocabulario.parquet").where("lista = 'dominio'").collect()]
    assert sorted(got) == sorted(terms)
    for term, r in got.items():
        places = [(archivo, len(re.findall(f"(?={re.escape(term)})", text))) for archivo, _, text in texts]
        places = [p for p in places if p[1]]
        assert (r.menciones, r.chunks, r.archivos) == (sum(n for _, n in places), len(places), len({a for a, _ in places}))
        about = {q for q, t in asked.items() if term in t}
        assert (r.preguntas, r.sin_cita) == (len(about), len(about & uncited))


def test_overlapping_terms(spark):
    chunks = spark.createDataFrame([("a", 1, "Banána ana"), ("a", 2, None), ("b", 1, "x")], "archivo string, chunk_no int, texto string")
    terms = spark.createDataFrame([("ana",), ("a",), ("nan",), ("ananas",), ("",), (None,), ("ana",)], "termino string")
    got = {(r.archivo, r.chunk_no, r.termino, r.menciones) for r in term_mentions(chunks, terms).collect()}
    assert got == {("a", 1, "ana", 3), ("a", 1, "a", 5), ("a", 1, "nan", 1)}


def test_few_products_give_the_leading_directions(monkeypatch):
    # Made-up texts whose directions are nearly equally strong, which is the slowest case.
    pick = np.random.default_rng(1)
    texts = (pick.random((3000, 1000)) < 0.02) * (1 + pick.random((3000, 1000)))
    texts /= np.linalg.norm(texts, axis=1, keepdims=True)
    products = []

    def multiplied(rows, basis):
        products.append(rows.T @ (rows @ basis))
        return products[-1]

    monkeypatch.setattr(word_vectors, "_multiplied", multiplied)
    found = word_vectors.leading_directions(texts, 1000, 64)
    best = np.linalg.eigvalsh(texts.T @ texts)[-64:].sum()
    assert ((texts @ found) ** 2).sum() >= 0.99 * best
    assert len(products) <= 12
