"""Chat conversations as training text, one example per assistant turn.

A conversation is written once, turn after turn.  Every assistant turn is the
target of one example: its context is all text before the turn, and only the
reply itself is trained on.  Examples of one conversation share their prefix,
so each names its context by length instead of repeating it; storage grows
with the conversation, not with its square.  ``with_examples`` writes all
examples out in full, ``example_texts`` chosen ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"

# A turn as written.  Inside role and text, a backslash stands before every
# backslash, number sign and less-than sign, so neither marker occurs there.
TURN = r"(?s)^### ((?:\\.|[^\\:])*): (.*)</turn>\n$"


def escaped(text: Column, marks: str = r"\\#<") -> Column:
    return F.regexp_replace(text, f"([{marks}])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``formatted``, ``start``,
    ``example``, ``loss_start``, ``loss_end``.

    ``formatted`` is the turn as written and ``start`` its offset in the
    conversation's text, in characters.  A turn of ``trained_role`` is the
    target of example number ``example``, whose text is the conversation up to
    the end of this turn and whose loss mask covers ``loss_start`` to
    ``loss_end``; other turns have nulls there.  Turns are ordered by ``turn``,
    null first, equal ones by role and text.  Null role and text read as empty;
    rows with a null ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escaped(role, r"\\#<:"), F.lit(": "))
    written = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                           F.concat(head, escaped(text), F.lit(CLOSE)).alias("formatted"),
                           F.length(head).alias("head"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trained = F.col("role") == trained_role
    size = F.length("formatted").cast("long")
    placed = written.select("*", trained.alias("trained"), (F.row_number().over(order) - 1).alias("position"),
                            (F.sum(size).over(so_far) - size).alias("start"),
                            F.sum(trained.cast("int")).over(so_far).alias("targets"))
    only = lambda value: F.when(F.col("trained"), value)
    return placed.select("conv_id", "position", "formatted", "start", only(F.col("targets") - 1).alias("example"),
                         only(F.col("start") + F.col("head")).alias("loss_start"),
                         only(F.col("start") + size - len(CLOSE)).alias("loss_end"))


def with_examples(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``text``, the full text of the turn's example; null where a turn has none."""
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (formatted.withColumn("parts", F.collect_list("formatted").over(so_far))
            .withColumn("text", F.when(F.col("example").isNotNull(), F.array_join("parts", ""))).drop("parts"))


def example_texts(formatted: DataFrame, chosen: DataFrame) -> DataFrame:
    """The full text of the examples in ``chosen`` (``conv_id``, ``example``), with their loss spans."""
    targets = formatted.join(chosen, ["conv_id", "example"]).select(
        "conv_id", "example", "loss_start", "loss_end", F.col("position").alias("last"))
    return (formatted.select("conv_id", "position", "formatted").join(targets, "conv_id")
            .where("position <= last").groupBy("conv_id", "example", "loss_start", "loss_end")
            .agg(F.array_sort(F.collect_list(F.struct("position", "formatted"))).alias("parts"))
            .select("conv_id", "example", F.array_join("parts.formatted", "").alias("text"), "loss_start", "loss_end"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of rows sorted by conversation and position, kept over batch borders."""
    now, done, open_row = None, [], False

    def closed():
        return (now, n, turns.hexdigest(), chars, loss.hexdigest(), size)

    for batch in batches:
        for conv, role, text, trained, length in zip(*(c.to_pylist() for c in batch.columns)):
            if not open_row or conv != now:
                if open_row:
                    done.append(closed())
                now, open_row = conv, True
                n, chars, size, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            n += 1
            size += length or 0
            turns.update(f"{role}\n{text}\n".encode())
            if trained is not None:
                chars += len(trained)
                loss.update(trained.encode())
        if done:
            yield _digest_rows(done)
            done = []
    if open_row:
        yield _digest_rows([closed()])


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DIGESTS)], schema=_DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what can be read back from its turns and examples.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` and ``loss_chars`` cover the text under the loss
    masks of the examples, and ``formatted_chars`` counts the examples' full
    texts.  A long conversation streams through one task row by row.
    """
    masked = F.substring("example_text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = with_examples(formatted).withColumnRenamed("text", "example_text").select(
        F.col("conv_id").cast("long"), "position", unescaped(F.regexp_extract("formatted", TURN, 1)).alias("role"),
        unescaped(F.regexp_extract("formatted", TURN, 2)).alias("text"), unescaped(masked).alias("trained"),
        F.length("example_text").cast("long").alias("length"))
    return (read.repartition("conv_id").sortWithinPartitions("conv_id", "position").drop("position")
            .mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                  "loss_sha256 string, formatted_chars bigint"))
