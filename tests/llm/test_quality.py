import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import documents, prose
from vitalake.llm.quality_classifier import quality_scores
from vitalake.llm.quality_rules import judge_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for k, run in enumerate(runs):
        if often[run] > 1:
            covered |= {k, k + 1, k + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def noisy(seed, n):
    """Invented junk: words glued to symbols."""
    return " ".join(w + "$$$%%%" for w in prose(seed, n).split())


def test_counts_and_verdicts(spark):
    good = [(k, prose(k, 400)) for k in range(40)]
    bad = [(100 + k, noisy(k, 400)) for k in range(5)]
    odd = [(200, None), (201, ""), (202, "á#b\n\n á#b\ná#b\r\nx"), (203, "uno dos tres " * 40), (204, prose(1, 49)),
           (205, "a\nb\na\nb\n"), (None, prose(9, 60))]
    rows = good + bad + odd
    trusted = spark.createDataFrame([(k,) for k in range(0, 40, 2)] + [(None,), (0,)], "doc_id long")
    got = judge_quality(documents(spark, rows), trusted).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {k for k, _ in good} | {None}


def test_every_trusted_document_counts(spark):
    """Among many short texts, each long one has an invented alphabet of its own."""
    long = [(-k, "".join(c if c == " " else chr(0x1000 + 64 * k + ord(c) % 64) for c in prose(k, 80)))
            for k in range(1, 41)]
    short = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("bara keten lovi").alias("text"))
    docs = short.union(documents(spark, long))
    judged = judge_quality(docs, docs.select("doc_id")).where("doc_id < 0").collect()
    assert len(judged) == 40 and all(r.kept for r in judged)


def test_rules_without_trusted_documents(spark):
    docs = documents(spark, [(1, prose(1, 80), 7)], "doc_id long, text string, kept int")
    nobody = spark.createDataFrame([], "doc_id long")
    row = judge_quality(docs, nobody, keep_text=True).collect()[0]
    assert row.kept is True and row.ratio == 0 and row.text == prose(1, 80)
    assert judge_quality(documents(spark, []), nobody).collect() == []


def test_scores_tell_held_out_documents_apart(spark):
    rows = [(k, noisy(k, 60 + k) if k % 4 == 0 else prose(k, 60 + k)) for k in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(300)] + [(None, 1), (5000, 0), (301, None)],
                                   "doc_id long, quality int")
    got = dict(quality_scores(documents(spark, rows), labels).collect())
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert all((got[k] >= 0.3) == (k % 4 != 0) for k in range(300, 400))


def test_scores_without_labels_or_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_scores(documents(spark, [(1, "x")]), nothing).collect()] == [0.5]
    assert quality_scores(documents(spark, []), nothing).collect() == []
