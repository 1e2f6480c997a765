import tracemalloc
from collections import Counter

import pyarrow as pa

from tests.llm.texts import documents, prose
from vitalake.llm import decontamination
from vitalake.llm.decontamination import benchmark_passages


def similarity(a, b):
    grams = [Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for w in (a, b)]
    common = (grams[0] & grams[1]).total()
    return common / (grams[0].total() + grams[1].total() - common)


def test_every_window_that_is_similar_enough(spark):
    items = [(k, prose(50 + k, 20 + 3 * k)) for k in range(8)] + [(8, "solo tres palabras"), (9, ""), (10, None), (11, prose(50, 20))]
    edited = items[7][1].split()
    edited[40] = "otra"
    rows = [(1, prose(1, 90) + " " + items[0][1].upper() + "\n" + prose(2, 50)), (2, " ".join(edited)),
            (3, items[3][1] + " " + prose(3, 200) + " " + items[3][1]), (4, "aquí solo tres palabras más"), (5, None), (6, ""),
            (7, prose(7, 500)), (8, " ".join(items[5][1].split()[:-2])), (None, items[2][1])]
    got = benchmark_passages(documents(spark, rows), documents(spark, items, "item_id long, text string")).collect()
    want = set()
    for i, text in rows:
        words = (text or "").lower().split()
        for j, item in items:
            item = (item or "").lower().split()
            width = min(len(item), len(words))
            if item and width and (len(item) >= 5 or width == len(item)):
                if any(similarity(words[s:s + width], item) >= 0.8 for s in range(len(words) - width + 1)):
                    want.add((i, j))
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert {(1, 0), (1, 11), (2, 7), (3, 3), (4, 8), (8, 5), (None, 2)} <= want
    assert sum((r.doc_id, r.item_id) == (3, 3) for r in got) == 2
    assert {r.start_word for r in got if r.doc_id == 1} == {90}


def test_repetitions_back_to_back_are_separate_passages(spark):
    item = prose(80, 40)
    edited = " ".join(["otra", *item.split()[1:]])
    rows = [(1, " ".join([prose(81, 30), item, item, edited, prose(82, 30)])), (2, " ".join([item] * 5))]
    got = benchmark_passages(documents(spark, rows), documents(spark, [(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.start_word) for r in got) == [(1, 30), (1, 70), (1, 110), *((2, 40 * k) for k in range(5))]


def test_a_long_text_of_one_item_needs_little_memory():
    item = prose(5, 60)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([" ".join([item] * 1000)])], names=["id", "text"])
    tracemalloc.start()
    found = list(decontamination._search(iter([batch]), decontamination.prepared([(9, item)])))
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
    assert found[0].column(2).to_pylist() == list(range(0, 60_000, 60))


def test_empty_tables(spark):
    nothing, one = documents(spark, []), documents(spark, [(1, prose(1, 30))])
    assert benchmark_passages(one, documents(spark, [], "item_id long, text string")).collect() == []
    assert benchmark_passages(nothing, one.withColumnRenamed("doc_id", "item_id")).collect() == []
