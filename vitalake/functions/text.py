"""Text column functions.

All but the accent folds are built-in Spark expressions.  Spark has no
Unicode normalisation function, so folding runs in an Arrow-batched pandas
UDF that computes each distinct value of a batch once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from vitalake.functions import spanish, worker

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
WS_RUN_PATTERN = rf"(?U){_WS}+"

# Characters trimmed from both ends of a question word.
QUESTION_PUNCTUATION = "?,.¿()¡!"


def ustrip(c: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def collapse_ws(c: Column) -> Column:
    """Replace each white-space run with one space, then strip."""
    return ustrip(F.regexp_replace(c, WS_RUN_PATTERN, " "))


def split_ws(c: Column) -> Column:
    """Split at white-space runs, dropping empty pieces (Python's str.split())."""
    return F.filter(F.split(c, WS_RUN_PATTERN), lambda t: t != "")


def digits_only(c: Column) -> Column:
    """Keep only Unicode decimal digits; null stays null, no digits gives ''."""
    return F.regexp_replace(c, r"\P{Nd}", "")


def title_runs(c: Column) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(cased, ""))


@pandas_udf(StringType())
def _fold_nfkd(values: pd.Series) -> pd.Series:
    return worker.fold_series(values, "NFKD")


@pandas_udf(StringType())
def _fold_nfd(values: pd.Series) -> pd.Series:
    return worker.fold_series(values, "NFD")


@pandas_udf(ArrayType(StringType()))
def _fold_tokens_nfd(values: pd.Series) -> pd.Series:
    return worker.fold_token_series(values, "NFD")


@pandas_udf(ArrayType(StringType()))
def _stem_tokens(values: pd.Series) -> pd.Series:
    return values.map(lambda words: None if words is None else [w and spanish.stem(w) for w in words])


def stem_tokens(c: Column) -> Column:
    """The Spanish stem of each lower-case word of an array."""
    return _stem_tokens(c)


def fold_compat(c: Column) -> Column:
    """NFKD, then drop combining characters (cleaning's accent removal)."""
    return _fold_nfkd(c)


def fold_marks(c: Column) -> Column:
    """NFD, then drop category Mn (retrieval's accent removal)."""
    return _fold_nfd(c)


def fold_marks_tokens(c: Column) -> Column:
    """``fold_marks`` applied to each element of an array of strings."""
    return _fold_tokens_nfd(c)


def canonical_city(c: Column, unknown: str = "Desconocido") -> Column:
    """Canonical city name: fold compatibility forms and accents, strip, title-case.

    Null or '' (and a value that folds to '') gives ``unknown``; a blank-only
    value gives ''.
    """
    folded = fold_compat(c)
    return (F.when(c.isNull() | (c == "") | (folded == ""), F.lit(unknown))
            .otherwise(title_runs(ustrip(folded))))


def repair_latin1_mojibake(c: Column) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 ('ClarÃ¡' -> 'Clará').

    Applies only when every character is at most U+00FF and the Latin-1
    bytes form valid UTF-8 that decodes to a different string.
    """
    raw = F.encode(c, "ISO-8859-1")
    fits = c.rlike(r"^[\x{00}-\x{ff}]*$")
    decoded = F.when(fits & F.is_valid_utf8(raw), F.decode(raw, "UTF-8"))
    return F.when(c.isNotNull() & decoded.isNotNull() & (decoded != c), decoded).otherwise(c)


def question_words(question: Column) -> Column:
    """Distinct words of a question: lower-case, split, trim punctuation, drop
    one-character words, fold accents (NFD, drop Mn); sorted by code point."""
    tokens = split_ws(F.lower(F.coalesce(question, F.lit(""))))
    trimmed = F.transform(tokens, lambda t: F.btrim(t, F.lit(QUESTION_PUNCTUATION)))
    kept = F.filter(trimmed, lambda t: F.length(t) > 1)
    return F.array_sort(F.array_distinct(fold_marks_tokens(kept)))


def plain_lemmas(text: Column) -> Column:
    """Content terms without a language model: lower-case, split at white
    space, fold each token (NFD, drop Mn); distinct, sorted by code point."""
    tokens = split_ws(fold_marks(F.lower(F.coalesce(text, F.lit("")))))
    return F.array_sort(F.array_distinct(tokens))
