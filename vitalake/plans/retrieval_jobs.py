"""Knowledge-base jobs: scan, chunk, index, and answer a table of questions.

Answering is a batch job: every question of the table is gated, embedded,
matched against the stored index with the exact kNN join,
reranked lexically and given exactly one answer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.text import fold_marks
from vitalake.operators import chunking, retrieval, terms
from vitalake.operators.encoders import HashingEncoder, WordVectorEncoder
from vitalake.operators.knn import knn_join, knn_self
from vitalake.plans.layout import Sources, prepare
from vitalake.session import apply_job_settings
from vitalake.sources import markdown, tables

ANSWER_K = 15
SEARCH_K = 3
# Text distances are compared at this precision, so that equal texts tie whatever the order of their words.
DISTANCE_DECIMALS = 6

REFUSALS = {
    retrieval.NO_CANDIDATES: "No encuentro información sobre esto en la base de conocimiento.",
    retrieval.OUT_OF_DOMAIN: "La pregunta está fuera del dominio de la base de conocimiento.",
    retrieval.BELOW_THRESHOLD: ("La base de conocimiento no responde esta pregunta con la "
                                "certeza suficiente."),
}


def _src(spark: SparkSession, source_dir: str) -> Sources:
    apply_job_settings(spark)
    return Sources(source_dir)


def kb_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return markdown.scan_markdown(tables.read_kb_files(spark, src.path("kb_archivos")))


def scan_markdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level Markdown files of the knowledge base, decoded to text."""
    return kb_docs(spark, source_dir)


def markdown_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each content line with the latest heading above it."""
    return chunking.markdown_sections(kb_docs(spark, source_dir))


def markdown_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heading-prefixed chunks of every knowledge-base file."""
    return chunking.markdown_chunks(kb_docs(spark, source_dir))


def content_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Term set of each chunk (mode without a language model)."""
    return terms.content_terms(markdown_chunks(spark, source_dir))


def read_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_questions(spark, _src(spark, source_dir).path("preguntas"))


def read_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(_src(spark, source_dir).path("vocabulario"))


def question_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word set of each question."""
    return terms.question_terms(read_questions(spark, source_dir))


def domain_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain-vocabulary terms of each question."""
    return terms.domain_terms(read_questions(spark, source_dir), read_vocabulary(spark, source_dir))


def noise_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the off-topic gate refuses each question."""
    return terms.noise_gate(read_questions(spark, source_dir), read_vocabulary(spark, source_dir))


def gate_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question label: questions, refusals by the gate and the refusal rate."""
    q = read_questions(spark, source_dir)
    gate = terms.noise_gate(q, read_vocabulary(spark, source_dir))
    j = q.select("id_pregunta", "tipo").join(gate, "id_pregunta")
    return (j.groupBy("tipo")
            .agg(F.count(F.lit(1)).alias("preguntas"), F.count_if("rechazada").alias("rechazadas"))
            .withColumn("tasa", (F.col("rechazadas") / F.col("preguntas")).cast("double")))


def kb_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per knowledge-base file: indexed or not, encoding, line count and chunk count."""
    src = _src(spark, source_dir)
    files = tables.read_kb_files(spark, src.path("kb_archivos"))
    scanned = markdown.scan_with_encoding(files)
    lines = F.when(F.col("incluido"), F.size(F.split("texto", chunking.LINE_BREAK, -1))).cast("int")
    counts = (chunking.markdown_chunks(markdown.scan_markdown(files))
              .groupBy(F.col("archivo").alias("ruta")).agg(F.count(F.lit(1)).alias("_n")))
    return (scanned.join(counts, "ruta", "left")
            .select("ruta", "incluido", "codificacion", lines.alias("lineas"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("chunks")))


def knn_search(spark: SparkSession, source_dir: str, k: int = SEARCH_K,
               block_rows: int | None = None) -> DataFrame:
    """For every stored vector, its ``k`` closest other vectors."""
    emb = spark.read.parquet(_src(spark, source_dir).path("embeddings"))
    return knn_self(emb, k, block_rows=block_rows)


# --- index and answering -------------------------------------------------------------------

def index_rows(chunks: DataFrame, encoder=None) -> DataFrame:
    """Chunks with their term sets and unit-length embeddings."""
    encoder = encoder or HashingEncoder()
    with_terms = chunks.select("archivo", "chunk_no", "texto",
                               terms.plain_lemmas(F.col("texto")).alias("terminos"))
    return encoder.encode(with_terms, "texto", "embedding") \
        .select("archivo", "chunk_no", "texto", "terminos", "embedding")


def build_kb_index(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   encoder=None) -> DataFrame:
    """Build the searchable index once and store it; a rebuild replaces it."""
    out = prepare(spark, "build_kb_index", out_dir)
    index_rows(markdown_chunks(spark, source_dir), encoder) \
        .write.mode("overwrite").parquet(out.kb_index)
    return spark.read.parquet(out.kb_index)


def embed_chunks(spark: SparkSession, source_dir: str, encoder=None) -> DataFrame:
    """Unit vectors of every chunk text and every (lower-cased) question."""
    encoder = encoder or HashingEncoder()
    chunks = markdown_chunks(spark, source_dir).select(
        F.lit("chunk").alias("fuente"),
        F.concat_ws("#", "archivo", F.col("chunk_no").cast("string")).alias("clave"),
        F.col("texto"))
    qs = read_questions(spark, source_dir).select(
        F.lit("pregunta").alias("fuente"), F.col("id_pregunta").cast("string").alias("clave"),
        F.lower(F.coalesce("pregunta", F.lit(""))).alias("texto"))
    return encoder.encode(chunks.unionByName(qs), "texto", "embedding")


def _all_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fuente``, ``clave``, ``texto`` of every chunk and every question."""
    chunks = markdown_chunks(spark, source_dir).select(
        F.lit("chunk").alias("fuente"),
        F.concat_ws("#", "archivo", F.col("chunk_no").cast("string")).alias("clave"), "texto")
    return chunks.unionByName(read_questions(spark, source_dir).select(
        F.lit("pregunta").alias("fuente"), F.col("id_pregunta").cast("string").alias("clave"),
        F.col("pregunta").alias("texto")))


def lemmatize_terms(spark: SparkSession, source_dir: str, lemmas: DataFrame | None = None) -> DataFrame:
    """Lemma sets of every chunk and every question."""
    return terms.lemma_terms(_all_texts(spark, source_dir), "texto", lemmas)


def word_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word families of every chunk and every question, so that their word forms match."""
    return terms.word_families(_all_texts(spark, source_dir), "texto")


def _chunk_key():
    """One text per chunk that sorts by file, then chunk number."""
    return F.concat("archivo", F.lit("\0"), F.lpad(F.col("chunk_no").cast("string"), 10, "0"))


def keyed_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks with ``chunk_id``, which sorts by file, then chunk number."""
    return chunks.select(_chunk_key().alias("chunk_id"), "archivo", "chunk_no", "texto")


def answer(questions: DataFrame, index: DataFrame, vocabulary: DataFrame, bonuses: DataFrame,
           encoder=None, k: int = ANSWER_K, block_rows: int | None = None,
           flagged_threshold: float = retrieval.FLAGGED_THRESHOLD,
           plain_threshold: float = retrieval.PLAIN_THRESHOLD) -> DataFrame:
    """One answer row per question: a cited chunk or one of three refusals.

    Status precedence: no_candidates, out_of_domain, below_threshold,
    answered.  Questions the gate refuses are not searched, and those with the
    same vector and domain terms are searched once.  Of equally close chunks,
    the first by file name and chunk number comes first.
    """
    encoder = encoder or HashingEncoder()
    feats = terms.question_features(questions, vocabulary)
    feats = encoder.encode(feats.withColumn("_qtext", F.lower(F.coalesce("pregunta", F.lit("")))),
                           "_qtext", "qvec").drop("_qtext")
    idx = index.select(_chunk_key().alias("chunk_id"), "archivo", "chunk_no",
                       "texto", "terminos", "embedding")
    has_index = idx.where(F.col("embedding").isNotNull()).limit(1).count() > 0
    ask = feats.where(~F.col("rechazada") & F.col("qvec").isNotNull())
    alike = ask.groupBy("qvec", "terminos").agg(F.min("id_pregunta").alias("_one"))
    cands = knn_join(alike.select(F.col("_one").alias("qid"), "qvec"),
                     idx.select(F.col("chunk_id").alias("cid"), F.col("embedding").alias("cvec")),
                     k, block_rows=block_rows, decimals=DISTANCE_DECIMALS)
    info = idx.select("chunk_id", "archivo", "chunk_no", "terminos",
                      fold_marks(F.lower("texto")).alias("_folded"))
    qterms = alike.select(F.col("_one").alias("qid"), F.col("terminos").alias("_qterms"))
    bonus = bonuses.select(F.col("archivo").alias("_bfile"),
                                              F.col("bono").alias("_bono"))
    c = (cands.join(info, cands["cid"] == info["chunk_id"]).join(qterms, "qid")
         .join(bonus, F.col("archivo") == F.col("_bfile"), "left"))
    flagged = (F.size("_qterms") > 0) & F.exists(
        "_qterms", lambda w: F.array_contains(F.col("terminos"), w) | F.col("_folded").contains(w))
    c = c.select(F.col("qid").alias("_one"), F.col("rank").alias("rango"),
                 F.col("dist").alias("distancia"), F.coalesce(flagged, F.lit(False)).alias("marcado"),
                 F.coalesce(F.col("_bono"), F.lit(0.0)).alias("bono"), "archivo", "chunk_no", "chunk_id")
    ranked = retrieval.rerank(c, "_one")
    best = retrieval.pick_best(ranked, alike.select("_one"), "_one",
                               ("archivo", "chunk_no", "chunk_id"), flagged_threshold, plain_threshold)
    best = best.join(idx.select("chunk_id", "texto"), "chunk_id", "left")
    j = (feats.select("id_pregunta", "pregunta", "rechazada", "qvec", "terminos")
         .join(alike, ["qvec", "terminos"], "left").join(best, "_one", "left"))
    estado = (F.when(F.col("qvec").isNull() | F.lit(not has_index), F.lit(retrieval.NO_CANDIDATES))
              .when(F.col("rechazada"), F.lit(retrieval.OUT_OF_DOMAIN))
              .otherwise(F.col("estado")))
    answered = estado == retrieval.ANSWERED
    respuesta = F.when(answered, F.format_string("Según %s:\n\n%s\n\n(confianza: %d%%)",
                                                 "archivo", "texto", "confianza"))
    for status, text in REFUSALS.items():
        respuesta = respuesta.when(estado == status, F.lit(text))

    def keep(c):
        return F.when(answered, F.col(c))

    return j.select("id_pregunta", "pregunta", estado.alias("estado"), keep("archivo").alias("archivo"),
                    keep("chunk_no").alias("chunk_no"), keep("texto").alias("texto"),
                    keep("distancia").alias("distancia"), keep("ajustada").alias("ajustada"),
                    keep("confianza").alias("confianza"), respuesta.alias("respuesta"))


def answer_questions(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     encoder=None, k: int = ANSWER_K) -> DataFrame:
    """Build the index, then answer every question of the question table."""
    return answer_from_index(spark, source_dir, build_kb_index(spark, source_dir, out_dir, encoder), encoder, k)


def answer_from_index(spark: SparkSession, source_dir: str, index: DataFrame, encoder=None, k: int = ANSWER_K) -> DataFrame:
    """Answer every question of the question table from a stored index."""
    src = _src(spark, source_dir)
    return answer(read_questions(spark, source_dir), index, read_vocabulary(spark, source_dir),
                  spark.read.parquet(src.path("bonos_fuente")), encoder, k)


def scorecard(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per label: questions, answered, refused, and the pass rate (answered
    for in-domain questions, refused for off-topic ones)."""
    j = answers.select("id_pregunta", "estado").join(questions.select("id_pregunta", "tipo"),
                                                     "id_pregunta")
    agg = j.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("preguntas"),
        F.count_if(F.col("estado") == retrieval.ANSWERED).alias("respondidas"),
        F.count_if(F.col("estado") != retrieval.ANSWERED).alias("rechazadas"))
    passed = F.when(F.col("tipo") == terms.NOISE, F.col("rechazadas")).otherwise(F.col("respondidas"))
    return agg.withColumn("tasa", (passed / F.col("preguntas")).cast("double"))


def retrieval_scorecard(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        encoder=None) -> DataFrame:
    """Answer the question set and score it per label."""
    answers = answer_questions(spark, source_dir, out_dir, encoder)
    return scorecard(answers, read_questions(spark, source_dir))


def stored_encoder(spark: SparkSession, source_dir: str) -> WordVectorEncoder:
    """An encoder with the word vectors of ``vectores_termino``."""
    return WordVectorEncoder(spark.read.parquet(_src(spark, source_dir).path("vectores_termino")))


def answer_citations(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per knowledge-base file, how many answers cite it and their mean confidence.

    Texts are compared by their word vectors.  Files that are never cited are
    candidates for a rewrite or for removal.
    """
    answers = answer_questions(spark, source_dir, out_dir, stored_encoder(spark, source_dir))
    cited = (answers.where(F.col("archivo").isNotNull()).groupBy("archivo")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("confianza").alias("confianza_media")))
    return (kb_docs(spark, source_dir).select("archivo").join(cited, "archivo", "left")
            .select("archivo", F.coalesce("_n", F.lit(0).cast("bigint")).alias("citas"), "confianza_media"))


def recall_at(index: DataFrame, encoder, ks: tuple[int, ...] = (1, 3, ANSWER_K)) -> DataFrame:
    """How often a question written in a chunk finds that chunk among its ``k`` nearest.

    A chunk's question runs from its first '¿' to the next '?'.  Questions
    without a vector take no part.
    """
    chunks = index.where(F.col("embedding").isNotNull()).select(_chunk_key().alias("cid"), "texto", F.col("embedding").alias("cvec"))
    asked = encoder.encode(chunks.select(F.col("cid").alias("qid"), F.regexp_extract("texto", r"¿[^?]*\?", 0).alias("_q"))
                           .where("_q <> ''"), "_q", "qvec").where(F.col("qvec").isNotNull())
    near = knn_join(asked, chunks, max(ks), decimals=DISTANCE_DECIMALS)
    # A question with a vector always has a nearest chunk, so rank 1 counts the questions.
    found = near.agg(F.count_if(F.col("rank") == 1).alias("preguntas"),
                     *[F.count_if((F.col("qid") == F.col("cid")) & (F.col("rank") <= k)).alias(f"_{k}") for k in ks])
    per_k = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_{k}").alias("aciertos")) for k in ks]))
    return found.select("preguntas", per_k.alias("_r")).select(
        "_r.k", "preguntas", "_r.aciertos",
        F.when(F.col("preguntas") > 0, F.col("_r.aciertos") / F.col("preguntas")).cast("double").alias("tasa"))


def retrieval_recall(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the search with the questions that the knowledge base itself contains."""
    encoder = stored_encoder(spark, source_dir)
    return recall_at(build_kb_index(spark, source_dir, out_dir, encoder), encoder)
