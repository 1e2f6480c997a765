import random
import tracemalloc

import pyarrow as pa

from tests.llm.texts import documents
from vitalake.llm import language_id, textkit
from vitalake.llm.language_id import detect_languages

SYLLABLES = {"en": ("th", "ing", "wh", "ea", "ed"), "de": ("sch", "ung", "ei", "keit", "ü"),
             "es": ("ción", "que", "ado", "ll", "ñ"), "fr": ("eau", "eux", "é", "oi", "que"), "xx": ("zz", "qk", "vx")}


def speech(lang, seed, n=40):
    """Invented words with the look of a language."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(n))


def test_held_out_texts_and_texts_without_letters(spark):
    langs = sorted(SYLLABLES)
    known = [(k, speech(langs[k % 5], k), langs[k % 5]) for k in range(200)] + [(None, "x", "en"), (999, None, "en"), (998, "y", None)]
    asked = [(1000 + k, speech(langs[k % 5], 5000 + k)) for k in range(100)]
    odd = [(1, None), (2, ""), (3, "12 + 7 = 19 €"), (4, "Ж"), (None, speech("de", 1))]
    got = detect_languages(documents(spark, asked + odd), documents(spark, known, "doc_id long, text string, lang string")).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == 105 and all(0 <= r.score <= 1 for r in got)
    assert all(found[1000 + k].lang_pred == langs[k % 5] for k in range(100))
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3
    assert found[4].lang_pred != "und" and found[None].lang_pred == "de"


def test_long_texts_and_many_short_ones_need_little_memory():
    short = pa.array(["dos palabras"] * 5000 + ["ab " * 1_000_000])
    tracemalloc.start()
    tables = [language_id.ngram_shares(data, offsets).sum(axis=1)
              for _, _, data, offsets in textkit.chunks(short, most_rows=language_id.ROWS)]
    assert sum(map(len, tables)) == 5001 and tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_without_examples(spark):
    none = documents(spark, [], "doc_id long, text string, lang string")
    assert [tuple(r) for r in detect_languages(documents(spark, [(1, "hola")]), none).collect()] == [(1, "und", 0.0)]
