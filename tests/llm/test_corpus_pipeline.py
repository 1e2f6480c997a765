import corpus_pipeline
from tests.llm.texts import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, id int"


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    clean = {k: prose(k, 1500 if k < 20 else 200) for k in range(1, 30)}
    item, passage = prose(70, 30), prose(71, 80)
    texts = clean | {40: clean[3], 41: clean[4] + " fin", 42: " ".join(w + "$$$###" for w in prose(8, 90).split()), 43: None,
                     44: "corto", 45: prose(72, 80) + " " + item, 46: prose(73, 90) + " " + passage,
                     47: prose(74, 90) + " " + passage + " " + prose(75, 60)}
    rows = [(k, t, "es", "s", len(t or ""), "?", 1) for k, t in texts.items()]
    rows.append((None, prose(76, 80), None, None, None, None, None))
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(1, 20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        seen.append({r.doc_id for r in docs.collect()})
        if k < 4:
            assert docs.columns == columns
        if k == 2:
            left = {r.doc_id: r for r in docs.collect()}
    everything = set(texts) | {None}
    assert seen[0] == everything - {42, 43, 44}
    assert seen[1] == seen[0] - {40, 41}
    assert passage in left[46].text and passage not in left[47].text and left[47].n_chars == len(left[47].text)
    assert all(left[k].text == t for k, t in clean.items())
    assert seen[3] == seen[1] - {45} and seen[4] == seen[3]


def test_rows_are_told_apart_and_the_result_is_readable(spark, tmp_path):
    item = prose(70, 30)
    rows = [(1, prose(1, 9000)), (2, prose(2, 200)), (3, prose(2, 200)), (3, prose(3, 200)), (None, prose(4, 90) + " " + item),
            (None, prose(5, 200)), (6, prose(6, 90) + " " + item), (6, prose(7, 200))]
    folder = str(tmp_path)
    spark.createDataFrame([(k, t, "es", "s", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder, f"{folder}/out")
    pieces = {}
    for r in corpus_pipeline.sequence_texts(spark, f"{folder}/out").collect():
        pieces.setdefault((r.doc_id, r.digest), {})[r.piece] = r.text
    texts = {(key[0], "".join(parts[k] for k in sorted(parts))) for key, parts in pieces.items()}
    assert texts == {rows[k] for k in (0, 1, 3, 5, 7)} and packed.count() > len(texts)


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    for name, kind in (("documents", COLUMNS), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int")):
        spark.createDataFrame([], kind).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
