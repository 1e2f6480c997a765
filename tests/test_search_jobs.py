"""Learned word vectors against NumPy, and search with them."""

import math

import numpy as np
import pytest

from tests.conftest import sf_dir
from vitalake.operators import word_vectors

SMALL = sf_dir("sf0.001")


def matrix_of(texts):
    """Rows of unit length, the words in order and their weights."""
    words = sorted({w for t in texts for w in t})
    weights = np.array([math.log((1 + len(texts)) / (1 + sum(w in t for t in texts))) + 1 for w in words])
    rows = np.array([[t.count(w) for w in words] for t in texts if t]) * weights
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), words, weights


def assert_best_space(texts, model, dim):
    rows, words, weights = matrix_of(texts)
    model = sorted(model, key=lambda r: r.termino)
    assert [r.termino for r in model] == words
    assert np.allclose([r.peso for r in model], weights)
    vectors = np.array([r.vector for r in model], float)
    dim = min(dim, len(words))
    assert vectors.shape == (len(words), dim)
    assert np.allclose(vectors.T @ vectors, np.eye(dim), atol=1e-3)
    best = (np.linalg.svd(rows, compute_uv=False)[:dim] ** 2).sum()
    assert ((rows @ vectors) ** 2).sum() >= 0.99 * best


@pytest.mark.parametrize("dim", [3, 50])
def test_space_of_a_small_table(spark, dim):
    pick = np.random.default_rng(3)
    texts = [[f"w{k}" for k in pick.zipf(1.6, pick.integers(0, 12)) % 30] for _ in range(60)]
    table = spark.createDataFrame([(t,) for t in texts] + [(None,)], "palabras array<string>")
    assert_best_space([*texts, []], word_vectors.train_word_vectors(table, dim).collect(), dim)


def test_no_words_and_too_many(spark):
    table = spark.createDataFrame([(["a", "b"],), ([],)], "palabras array<string>")
    assert word_vectors.train_word_vectors(table.where("size(palabras) = 0")).collect() == []
    with pytest.raises(ValueError):
        word_vectors.train_word_vectors(table, max_words=1)
