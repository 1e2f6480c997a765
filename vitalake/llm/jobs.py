"""Jobs over stored tables: each reads ``<source>/<table>.parquet`` whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import (collocations, decontamination, html_text, language_id, near_duplicates, packing,
                          quality_classifier, quality_rules, repeated_bytes, repeated_words, similar_documents)
from vitalake.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"),
                                                 shingle_words=3, max_bits=3)


def repeated_byte_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing 50-byte repeats leaves of every document."""
    kept = repeated_bytes.strip_repeated_bytes(
        _table(spark, source_dir, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing 50-word repeats leaves of every document."""
    kept = repeated_words.strip_repeated_words(
        _table(spark, source_dir, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return _table(spark, source_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents"),
                                       trusted_documents(spark, source_dir)).drop("lang", "source", "n_chars")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document.

    Near duplicates lie in different sequences.
    """
    # The outline stands for the id, so that repeated and null ids stay apart.
    docs = _table(spark, source_dir, "documents").select(packing.outline().alias("document"), "text")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_bits=3, id_col="document")
    outlines = groups.select("document.*", F.col("component_id").alias("cluster"))
    return packing.pack_outlines(outlines).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item."""
    return decontamination.benchmark_passages(_table(spark, source_dir, "documents"),
                                              _table(spark, source_dir, "benchmark"))


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document; one fold of five is never learned from."""
    labels = _table(spark, source_dir, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    scored = quality_classifier.quality_scores(_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of three is never learned from."""
    docs = _table(spark, source_dir, "documents")
    found = language_id.detect_languages(docs, docs.where(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(_table(spark, source_dir, "pages"))


def firm_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The word sequences of each language that belong together most firmly."""
    return collocations.collocations(_table(spark, source_dir, "documents"), least=30, top=2000)


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document by the word triples it shares with others."""
    return similar_documents.similar_groups(_table(spark, source_dir, "documents"), shingle_words=3, percent=85)
