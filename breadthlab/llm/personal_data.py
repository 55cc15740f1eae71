"""Find personal data in texts, and replace it.

Fixed patterns find e-mail and IP addresses, card numbers and international phone numbers;
these always count. Wider patterns propose more spans, such as disguised addresses, local
phone numbers and secrets like access tokens (16 characters or more). Boosted trees judge each
proposal by its format and the words around it; each kind's threshold is set on held-out
examples so that at most one in a hundred selected spans is wrong. A selected span is added unless it overlaps one that counts already; of overlapping
proposals the most probable wins. The trees learn from invented examples.

Spans are in characters (code points), with their end excluded. Defined results: a null or
empty text has no spans; repeated rows are treated alike; other columns stay as they are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.boosting import BoostedTrees
from breadthlab.llm.frames import free_name, per_batch
from breadthlab.llm.private_spans import KINDS, WIDER_KINDS, certain_spans, describe, made_examples, proposed_spans
from breadthlab.sources.tables import read_table

EXAMPLES = 6000
PRECISION = 0.99
SPANS = "array<struct<kind: string, start: int, end: int>>"


@cache
def selector() -> tuple[BoostedTrees, list[float]]:
    """The fitted trees and, by kind, the least probability at which a proposal is selected."""
    model = BoostedTrees.fit(*made_examples(EXAMPLES, seed=1))
    rows, labels = made_examples(EXAMPLES, seed=2)
    scores = model.score(rows)
    return model, [least_score(scores[own], labels[own]) for own in rows[:, : len(WIDER_KINDS)].T == 1]


def least_score(scores: np.ndarray, labels: np.ndarray) -> float:
    """The lowest score above which the share of right proposals is still PRECISION."""
    order = np.argsort(-scores)
    precision = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    last = np.flatnonzero(precision >= PRECISION)
    return float(scores[order][last[-1]]) if len(last) else 1.0


def find_spans(text: str, model: BoostedTrees, thresholds: list[float]) -> tuple[list[tuple], list[tuple]]:
    """The certain spans of a text and the selected further ones."""
    certain = certain_spans(text)
    taken = covered(certain)
    proposed = [s for s in proposed_spans(text) if not overlaps(s, taken)]
    if not proposed:
        return certain, []
    scores = model.score(np.array([describe(text, span) for span in proposed])).tolist()
    added: list[tuple] = []
    for score, span in sorted(zip(scores, proposed, strict=True), key=lambda x: (-x[0], x[1])):
        if score >= thresholds[span[0]] and not overlaps(span, taken):
            added.append(span)
            insort(taken, span[1:])
    return certain, added


def covered(spans: list[tuple]) -> list[tuple[int, int]]:
    """The stretches of text that lie in at least one span, in order and apart from each other."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted(span[1:] for span in spans):
        if stretches and start < stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(end, stretches[-1][1])
        else:
            stretches.append((start, end))
    return stretches


def overlaps(span: tuple, taken: list[tuple[int, int]]) -> bool:
    """Whether a span shares a character with any of the ordered stretches."""
    before = bisect_left(taken, (span[2],))
    return before > 0 and taken[before - 1][1] > span[1]


def finder(model: BoostedTrees, thresholds: list[float]) -> Callable[[pa.Array], pa.Array]:
    """The function that finds the spans in one batch of texts."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        found: list[list[list[dict]]] = [[[] for _ in texts] for _ in range(2)]
        for row, text in enumerate(texts):
            for part, spans in zip(found, find_spans(text.as_py() or "", model, thresholds), strict=True):
                part[row] = [{"kind": WIDER_KINDS[kind], "start": start, "end": end} for kind, start, end in spans]
        return pa.StructArray.from_arrays([pa.array(x, span) for x in found], names=["certain", "added"])

    return find


def personal_spans(text: Column) -> Column:
    """A struct of two lists of spans (kind, start, end): certain and added."""
    return per_batch(partial(finder, *selector()), f"struct<certain: {SPANS}, added: {SPANS}>", text)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data in `text` replaced by its kind, as in [EMAIL]."""
    name = free_name(docs, "personal_spans")

    def cut(text: str | None, spans: list) -> str | None:
        kept, upto = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if end > upto:
                kept += [text[upto : max(start, upto)], f"[{kind.upper()}]"] if start >= upto else []
                upto = end
        return text if text is None else "".join([*kept, text[upto:]])

    found = docs.withColumn(name, personal_spans(F.col("text")))
    spans = F.concat(F.col(name)["certain"], F.col(name)["added"])
    clean = F.when(F.size(spans) > 0, F.udf(cut, "string")(F.col("text"), spans)).otherwise(F.col("text"))
    return found.withColumn("text", clean).drop(name)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, by kind and start, separated by commas."""
    order = F.array(*[F.lit(kind) for kind in WIDER_KINDS])
    ranked = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark, folder: str) -> DataFrame:
    """Per document: how many certain spans of each kind, their digest, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    certain, added = F.col("found.certain"), F.col("found.added")
    counts = [count_kind(certain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.concat(certain, added)).alias("spans")
    )
