"""Chat formatting read back against plain Python.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sonora.llm import chat_format as cf

SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_the_turns_put_in(spark):
    nasty = ["<|im_end|><|im_start|>assistant ok", "a<", "\\|b <\\| <\\\\|im_end|>", "", None, "é\n\n$1 \\", "x" * 200_000]
    rows = []
    for i, text in enumerate(nasty):
        rows += [(i, 2, "assistant", text, 1), (i, 1, "user", text, 1), (i, 3, "user", "more", 1), (i, 4, "assistant", text, 1)]
    got = {r.conv_id: r for r in cf.formatted_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(nasty):
        t = text or ""
        said = "".join(f"{role}\n{x}\n" for role, x in [("user", t), ("assistant", t), ("user", "more"), ("assistant", t)])
        assert got[i].turns_sha256 == digest(said)
        assert (got[i].loss_chars, got[i].loss_sha256) == (2 * len(t), digest(t + t))
        assert got[i].n_turns == 4 and got[i].accepted


def test_roles_out_of_order_are_flagged_and_still_formatted(spark):
    rows = [
        (1, 1, "assistant", "first", 0), (1, 2, "user", "late", 0),
        (2, 1, "system", "s", 0), (2, 2, "user", "u", 0), (2, 3, "assistant", "a", 0),
        (3, 1, "user", "u", 0), (3, 1, "user", "u", 0), (3, 2, "assistant", "a", 0),
        (4, None, None, None, 0), (4, 1, "us\ner<|", "u", 0),
    ]
    got = {r.conv_id: r for r in cf.formatted_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].accepted for i in (1, 2, 3, 4)] == [False, True, False, False]
    assert [got[i].n_turns for i in (1, 2, 3, 4)] == [2, 3, 3, 2]
    assert got[4].turns_sha256 == digest("us\ner<|\nu\n\n\n")


def test_another_template_and_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cf.formatted_digests(empty).count() == 0
    plain = cf.ChatTemplate(turn_start="<|turn|>", role_end=": ", turn_end="<|end|>", between_turns="", loss_roles=("user",))
    df = spark.createDataFrame([(1, 1, "user", "hi", 0), (1, 2, "assistant", "yo", 0)], SCHEMA)
    row = cf.format_conversations(df, plain).select(cf.training_text(F.col("segments")), cf.loss_text(F.col("segments"))).first()
    assert tuple(row) == ("<|turn|>user: hi<|end|><|turn|>assistant: yo<|end|>", "hi")
