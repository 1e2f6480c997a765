"""Chunking, term sets, exact kNN, reranking and answering on hand-built rows."""

import datetime as dt
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitalake.sources import markdown


def docs(spark, *texts):
    return spark.createDataFrame([(f"f{i}.md", t) for i, t in enumerate(texts)], "archivo string, texto string")


def test_scan_and_file_report(spark):
    # Made-up knowledge-base files covering each scan rule.
    files = [
        ("a.md", "# Título\nañadir texto largo aquí".encode("utf-8")),
        ("b.md", "# Latin\ncanción larga de prueba".encode("latin-1")),
        ("c.md", b""),
        ("d.MD", b"# x\nno se indexa este"),
        ("sub/e.md", b"# x\nno se indexa este"),
        ("f.md", b"   \n  "),
        ("g.md.bak", b"# x"),
    ]
    df = spark.createDataFrame([(p, bytearray(c), dt.datetime(2025, 1, 1)) for p, c in files],
                               "ruta string, contenido binary, modificado timestamp")
    scanned = {r["archivo"]: r["texto"] for r in markdown.scan_markdown(df).collect()}
    assert scanned == {"a.md": "# Título\nañadir texto largo aquí",
                       "b.md": "# Latin\ncanción larga de prueba", "f.md": "   \n  "}
    enc = {r["ruta"]: (r["incluido"], r["codificacion"]) for r in markdown.scan_with_encoding(df).collect()}
    assert enc["a.md"] == (True, "utf-8") and enc["b.md"] == (True, "latin-1")
    assert enc["c.md"] == (False, None) and enc["sub/e.md"] == (False, None)


def python_terms(text):
    return sorted({"".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn")
                   for t in text.lower().split()})


def brute_knn(ids, vecs, k):
    out = {}
    for i, a in zip(ids, vecs):
        d = sorted((float(np.sum((np.asarray(a, float) - np.asarray(b, float)) ** 2)), j)
                   for j, b in zip(ids, vecs) if j != i and len(b) == len(a))
        out[i] = [(j, dist) for dist, j in d[:k]]
    return out
