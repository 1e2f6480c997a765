import hashlib

from pyspark.sql import functions as F

from vitalake.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string"
# Invented turns; some hold the markers of the format itself.
TURNS = [(1, 0, "system", "Sé breve."), (1, 1, "user", "¿Qué?\n\\### x: </turn>\n"), (1, 2, "assistant", "\\\\ ### assistant: a</turn>"),
         (1, 4, "assistant", ""), (1, 3, "user", None), (2, 0, "a:b\\", "#"), (2, 0, None, "dos"), (3, 0, "assistant", "hola 😀"),
         (3, 0, "assistant", "hola 😀"), (None, None, "user", "x")]


def test_digests_of_what_is_read_back(spark):
    formatted = chat_format.format_turns(spark.createDataFrame(TURNS, SCHEMA))
    got = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    by_conv = {}
    for conv, turn, role, text in TURNS:
        by_conv.setdefault(conv, []).append((turn or 0, role or "", text or ""))
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort()
        replies = "".join(t for _, r, t in turns if r == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns) and row.loss_chars == len(replies)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()


def test_each_reply_is_an_example_with_all_turns_before_it(spark):
    formatted = chat_format.format_turns(spark.createDataFrame(TURNS, SCHEMA))
    whole = "".join(r.formatted for r in formatted.where("conv_id = 1").orderBy("position").collect())
    chosen = formatted.where(F.col("example").isNotNull()).select("conv_id", "example")
    rows = chat_format.example_texts(formatted, chosen).where("conv_id = 1").orderBy("example").collect()
    assert [r.example for r in rows] == [0, 1]
    assert all(whole.startswith(r.text) for r in rows) and rows[1].text == whole
    assert rows[0].text[rows[0].loss_start:rows[0].loss_end] == r"\\\\ \#\#\# assistant: a\</turn>"
    assert rows[1].loss_start == rows[1].loss_end


def test_digests_count_the_full_text_of_every_example(spark):
    formatted = chat_format.format_turns(spark.createDataFrame(TURNS, SCHEMA))
    chosen = formatted.where(F.col("example").isNotNull()).select("conv_id", "example")
    want = {}
    for r in chat_format.example_texts(formatted, chosen).collect():
        want[r.conv_id] = want.get(r.conv_id, 0) + len(r.text)
    got = {r.conv_id: r.formatted_chars for r in chat_format.conversation_digests(formatted).collect()}
    assert got == {conv: want.get(conv, 0) for conv in (1, 2, 3, None)}


def test_no_turns(spark):
    formatted = chat_format.format_turns(spark.createDataFrame([], SCHEMA))
    assert chat_format.conversation_digests(formatted).collect() == []
