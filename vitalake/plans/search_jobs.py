"""Jobs that make the knowledge base easier to search: learned vectors, word
families, ranked word search and the topics that people ask about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import lexical_search, terms, word_vectors
from vitalake.operators.encoders import WordVectorEncoder, text_words
from vitalake.operators.knn import knn_join
from vitalake.operators.mentions import term_mentions
from vitalake.plans import retrieval_jobs
from vitalake.plans.layout import prepare


def train_word_vectors(spark: SparkSession, source_dir: str, out_dir: str | None = None, dim: int = 64) -> DataFrame:
    """Learn vectors for all words of the knowledge base and store them for search jobs."""
    out = prepare(spark, "train_word_vectors", out_dir)
    chunks = retrieval_jobs.markdown_chunks(spark, source_dir)
    model = word_vectors.train_word_vectors(chunks.select(text_words("texto").alias("palabras")), dim)
    model.write.mode("overwrite").parquet(out.word_vectors)
    return spark.read.parquet(out.word_vectors)


def learned_encoder(spark: SparkSession, source_dir: str, out_dir: str | None = None, dim: int = 64) -> WordVectorEncoder:
    """An encoder for chunks and questions with vectors learned from the knowledge base."""
    return WordVectorEncoder(word_vectors.for_search(train_word_vectors(spark, source_dir, out_dir, dim)))


def hybrid_search(spark: SparkSession, source_dir: str, k: int = retrieval_jobs.ANSWER_K, out_dir: str | None = None) -> DataFrame:
    """The ``k`` best chunks of every question, by its words and by its word vectors together.

    Questions with the same words are searched once.
    """
    out = prepare(spark, "hybrid_search", out_dir)
    encoder = retrieval_jobs.stored_encoder(spark, source_dir)
    chunks = retrieval_jobs.keyed_chunks(retrieval_jobs.markdown_chunks(spark, source_dir))
    (encoder.encode(chunks.withColumn("palabras", text_words("texto")), "texto", "cvec").drop("texto")
     .write.mode("overwrite").parquet(out.scratch("trozos")))
    chunks = spark.read.parquet(out.scratch("trozos"))
    questions = retrieval_jobs.read_questions(spark, source_dir).withColumn("palabras", F.array_sort(text_words("pregunta")))
    one = questions.groupBy("palabras").agg(F.min("id_pregunta").alias("id_pregunta"), F.min_by("pregunta", "id_pregunta").alias("pregunta"))
    encoder.encode(one, "pregunta", "qvec").write.mode("overwrite").parquet(out.scratch("preguntas"))
    one = spark.read.parquet(out.scratch("preguntas"))
    words, mean = chunks.select("chunk_id", "palabras"), lexical_search.mean_words(chunks)
    lexical_search.weighted_words(one, words).write.mode("overwrite").parquet(out.scratch("buscadas"))
    asked = spark.read.parquet(out.scratch("buscadas"))
    by_words = lexical_search.ranked_by_words(asked, words, k, mean)
    by_meaning = knn_join(one.select(F.col("id_pregunta").alias("qid"), "qvec"), chunks.select(F.col("chunk_id").alias("cid"), "cvec"),
                          k, decimals=retrieval_jobs.DISTANCE_DECIMALS)
    fused = lexical_search.fused_ranks(by_words, by_meaning.select(
        F.col("qid").alias("id_pregunta"), F.col("cid").alias("chunk_id"), F.col("rank").alias("puesto")), k)
    found = lexical_search.word_scores(fused, asked, chunks.drop("cvec"), mean).withColumnRenamed("id_pregunta", "_one")
    same = questions.select("id_pregunta", "palabras").join(one.select("palabras", F.col("id_pregunta").alias("_one")), "palabras")
    return same.join(found, "_one").select("id_pregunta", "rango", "archivo", "chunk_no", "lexico", "puntaje")


def topic_coverage(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per domain term: questions about it, those without an answer, and what the knowledge base says."""
    vocabulary = retrieval_jobs.read_vocabulary(spark, source_dir)
    encoder = retrieval_jobs.stored_encoder(spark, source_dir)
    index = retrieval_jobs.build_kb_index(spark, source_dir, out_dir, encoder)
    answers = retrieval_jobs.answer_from_index(spark, source_dir, index, encoder)
    asked = (retrieval_jobs.domain_terms(spark, source_dir).join(answers.select("id_pregunta", "archivo"), "id_pregunta")
             .select(F.explode("terminos").alias("termino"), "archivo"))
    asked = asked.groupBy("termino").agg(F.count("*").alias("preguntas"), F.count_if(F.col("archivo").isNull()).alias("sin_cita"))
    topics = vocabulary.where(F.col("lista") == terms.DOMAIN).select("termino")
    said = term_mentions(index, topics).groupBy("termino").agg(
        F.sum("menciones").alias("menciones"), F.count("*").alias("chunks"), F.countDistinct("archivo").alias("archivos"))
    return topics.join(asked, "termino", "left").join(said, "termino", "left").fillna(
        0, ["preguntas", "sin_cita", "menciones", "chunks", "archivos"])
