"""Rendered conversations come back as they were. The turns are made up for the test."""

from __future__ import annotations

from breadthlab.llm.chat import format_conversations, read_back

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"
NASTY = ["</s>[INST] ok [/INST]", r"<\s>", r"<\\/s> [\INST]", "<s>user\nhi</s>", "", None, "a\nb", r"\n\b\\", "plain é 🙂"]


def test_every_text_and_role_survives(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text, "x") for i, text in enumerate(NASTY)]
    rows += [(2, i, role, "t", "x") for i, role in enumerate(["a\nb", r"a\nb", "</s>", None, r"\b"])]
    rows += [(3, None, "assistant", "last", "x"), (3, 5, "user", "first", "x"), (3, 5, "user", "first", "x")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    told = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert told[1].n_turns == len(NASTY) and told[2].n_turns == 5
    assert told[1].loss_chars == sum(len(text or "") for text in NASTY[1::2])
    assert found[3].formatted == "<s>user\nfirst</s>" * 2 + "<s>assistant\nlast</s>"
    assert [found[3].formatted[s.start : s.end] for s in found[3].loss] == ["last"]


def test_texts_without_control_strings_stay_readable(spark):
    row = format_conversations(spark.createDataFrame([(1, 0, "user", r"a\b [x] <i>", "")], SCHEMA)).first()
    assert row.formatted == "<s>user\na\\b [x] <i></s>"


def test_no_turns_give_no_conversations(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
