"""From raw documents to packed training sequences.

``STAGES`` run in order; each takes what its predecessor kept, and its result
is stored before the next one reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import decontamination, jobs, near_duplicates, packing, quality_rules, repeated_bytes
from vitalake.session import new_output_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
REPEAT_BYTES = 50


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns out of the operators' way."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("document"), "doc_id", "text")


def _restored(carried: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now."""
    columns = {c: F.col("document").getField(c) for c in docs.columns} | {"text": F.col("text")}
    return carried.select(*[value.alias(name) for name, value in columns.items()])


def _row_key() -> Column:
    """One value for equal pairs of id and text."""
    return F.xxhash64("doc_id", F.isnull("text"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for the rows with one of ``keys``."""
    return docs.join(keys, _row_key() == keys["row_key"], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judge_quality(_carried(docs), jobs.trusted_documents(spark, sf_dir), keep_text=True)
    return _restored(judged.where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, so a copy does not take other texts of
    its id with it.  A row without an id is not dropped.  Rows that repeat both
    id and text are one document.
    """
    rows = docs.select(F.struct("doc_id", _row_key().alias("row_key")).alias("row"), "text").where("doc_id is not null")
    groups = near_duplicates.near_duplicate_groups(rows, SHINGLE_WORDS, MAX_BITS, id_col="row")
    copies = groups.where("row.row_key <> component_id.row_key").select("row.row_key")
    left = _without(docs, copies)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else go."""
    cut = repeated_bytes.strip_repeated_bytes(_carried(docs), REPEAT_BYTES, characters=True)
    left = cut.where("n_removed = 0 or n_removed < n_bytes").withColumn(
        "text", F.when(F.col("n_bytes") > 0, F.col("kept").cast("string")).otherwise(""))
    result = _restored(left, docs)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of ``benchmark``; rows are told apart by id and text."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_passages(docs.select(_row_key().alias("row_key"), "text"), items, id_col="row_key")
    return _without(docs, leaks.select("row_key").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    The result of each stage is written to ``output_dir``, by default a new
    folder on shared storage, in a subfolder with the stage's number from 0.
    ``sequence_texts`` reads the packed texts from there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir or new_output_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def sequence_texts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The packed sequences that ``run`` wrote, with the text of every piece."""
    last = len(STAGES) - 1
    return packing.piece_texts(spark.read.parquet(f"{output_dir}/{last}"), spark.read.parquet(f"{output_dir}/{last - 1}"))
