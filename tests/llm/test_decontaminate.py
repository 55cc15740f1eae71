"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import pickle
import re

import pyarrow as pa
from pyspark.sql import functions as F

from breadthlab.llm.decontaminate import WindowIndex, decontaminate, find_benchmark, words_hit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def hits(text: str | None, items: list[tuple]) -> tuple[int, list[str]]:
    words, covered, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                covered.update(range(i, i + size))
                found.add(name or "")
    return len(covered), sorted(found)


def test_hits_equal_those_of_a_full_search(spark, make_sentence, make_documents, odd_rows):
    items = [("a", make_sentence(50, 25)), ("b", make_sentence(10, 60)), ("short", "One two"), (None, make_sentence(51, 10)), ("none", None)]
    passage = make_sentence(50, 25).upper().replace(" ", ", ")
    rest = ("en", "s", None, None, None, None, None)
    rows = odd_rows + [(60, f"x {passage} y {make_sentence(51, 10)}", *rest), (61, " ".join(passage.split()[3:12]), *rest)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (16_000_000, 100):
        found, name = find_benchmark(make_documents(rows), benchmark, block_chars=block)
        result = found.select("text", words_hit(F.col(name)["spans"]), F.array_sort(F.col(name)["items"])).collect()
        assert len(result) == len(rows)
        for text, count, names in result:
            assert (count, names) == hits(text, items)


def test_an_index_takes_few_bytes_per_character(make_sentence):
    texts = [make_sentence(i, 2000) for i in range(100)]
    index = WindowIndex([str(i) for i in range(100)], pa.array(texts))
    assert len(pickle.dumps(index)) < 8 * sum(map(len, texts))


def test_spans_are_cut_out(spark, make_sentence, make_documents):
    passage = make_sentence(50, 12)
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    docs = make_documents([(1, f"Before it: {passage}! After.", *[None] * 7), (2, "clean", *[None] * 7), (3, None, *[None] * 7)])
    assert [r.text for r in decontaminate(docs, benchmark, remove="spans").orderBy("doc_id").collect()] == ["Before it: ! After.", "clean", None]
    assert {r.doc_id for r in decontaminate(docs, benchmark).collect()} == {2, 3}
