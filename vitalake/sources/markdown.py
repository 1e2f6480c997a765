"""Knowledge-base scan: top-level Markdown files decoded with a Latin-1 fallback."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_markdown_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder as (ruta, contenido, modificado); ruta is relative to ``folder``."""
    root = urlsplit(folder).path.rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    # The folder's own path leads every file's path, after scheme and host.
    rel = F.substring(F.col("path"), F.locate(root, F.col("path")) + len(root), F.length("path"))
    return files.select(rel.alias("ruta"), F.col("content").alias("contenido"),
                        F.col("modificationTime").alias("modificado"))


def decoded(contenido):
    """(texto, codificacion) columns: UTF-8 when the bytes are valid UTF-8, else Latin-1."""
    utf8 = F.is_valid_utf8(contenido)
    text = F.when(utf8, F.decode(contenido, "UTF-8")).otherwise(F.decode(contenido, "ISO-8859-1"))
    enc = F.when(utf8, F.lit("utf-8")).otherwise(F.lit("latin-1"))
    return text, enc


def is_indexed(ruta, contenido):
    """Top-level ``.md`` files (case matters) that are not empty."""
    return (~ruta.contains("/")) & ruta.endswith(".md") & (F.length(contenido) > 0)


def scan_markdown(files: DataFrame) -> DataFrame:
    """(archivo, texto) for every indexed file; a byte-order mark and line ends stay."""
    text, _ = decoded(F.col("contenido"))
    return (files.where(is_indexed(F.col("ruta"), F.col("contenido")))
            .select(F.col("ruta").alias("archivo"), text.alias("texto")))


def scan_with_encoding(files: DataFrame) -> DataFrame:
    """Every file with whether it is indexed, its encoding and its text."""
    text, enc = decoded(F.col("contenido"))
    inc = F.coalesce(is_indexed(F.col("ruta"), F.col("contenido")), F.lit(False))
    return files.select("ruta", inc.alias("incluido"),
                        F.when(inc, enc).alias("codificacion"),
                        F.when(inc, text).alias("texto"))
