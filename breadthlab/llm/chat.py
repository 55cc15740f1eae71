"""Render conversations as training text, with a mask of the parts to learn from.

A turn is written as <s>, its role, a line break, its text and </s>. A deterministic parser
reads the rendered text back into turns. A conversation whose texts contain control strings
does not come back as it was; it is rendered again with these strings escaped, by one
backslash more after their first character, which the parser removes. The second rendering
always comes back identical, and the job fails if it ever did not.

Only built-in functions are used. A conversation becomes one row, so it must fit in memory.

Defined results: turns are ordered by turn, rows without one last, equal ones by role and
text; repeated rows are turns of their own; a null role or text counts as empty; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BEGIN, END = "<s>", "</s>"
#: Control strings: the marks of turns and those of the common instruction template.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """The text with a backslash more inside each control string."""
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def escape_role(role: Column) -> Column:
    """A role on one line, without control strings."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """Undo `escape_role`."""
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def render(turns: Column, escaped: bool) -> Column:
    """The turns as one text."""

    def one(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        if escaped:
            role, text = escape_role(role), escape(text)
        return F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END))

    return F.array_join(F.transform(turns, one), "")


def parse(rendered: Column) -> Column:
    """The turns (role and text) in a rendered text."""

    def one(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(role) + 2, F.char_length(part))
        role = F.substring(role, F.lit(len(BEGIN) + 1), F.char_length(role))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(rendered, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), one)


def loss_spans(rendered: Column) -> Column:
    """Where the texts of the assistant's turns lie in a rendered text: start and end, in characters."""
    parts = F.split(rendered, END, -1)
    opening = F.lit(f"{BEGIN}{ASSISTANT}\n")
    found = F.aggregate(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start: int, end: int>>").alias("spans")),
        lambda state, part: F.struct(
            (state["at"] + F.char_length(part) + len(END)).alias("at"),
            F.when(
                F.startswith(part, opening),
                F.concat(
                    state["spans"],
                    F.array(
                        F.struct(
                            (state["at"] + F.char_length(opening)).alias("start"),
                            (state["at"] + F.char_length(part)).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return found


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, formatted (its text) and loss (the spans to learn from).

    `turns` has conv_id, turn, role and text.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    source = gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    plain = source.withColumn("formatted", render(F.col("turns"), escaped=False))
    kept = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted"))
    final = plain.withColumn("formatted", F.coalesce(kept, render(F.col("turns"), escaped=True)))
    failed = F.raise_error(F.lit("a conversation does not come back from its rendered text"))
    checked = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(failed)
    final = final.select("conv_id", checked.alias("formatted"))
    return final.withColumn("loss", loss_spans(F.col("formatted")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its rendered text and mask contain: counts and digests of the turns and of the masked text."""
    turns = parse(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss", lambda s: F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    learnt = F.array_join(F.transform(masked, unescape), "")
    read = formatted.select("conv_id", "formatted", F.size(turns).alias("n_turns"), told.alias("told"), learnt.alias("learnt"))
    return read.select(
        "conv_id",
        F.col("n_turns").cast("bigint").alias("n_turns"),
        F.sha2("told", 256).alias("turns_sha256"),
        F.char_length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
