"""Cuts against a regular expression over the characters, and an exact way back."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import functions as F

from breadthlab.llm.fill_in_middle import filled_in_documents, rearrange, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: white space of all kinds, wide characters, and markers in the text.
TEXTS = ["a", " ", "\n\n", "a\tb\x0bc\x0cd\re ", "  é 日本語 x 🙂 \n", "keep <P> this", "<M>", "x<S", "P> <", "word " * 5000]


def by_expression(doc_id: int | None, text: str | None) -> tuple:
    """n, form, characters before and in the middle, and the rearranged text."""
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cuts_by_expression_and_can_be_undone(make_documents, odd_rows):
    rest = odd_rows[0][2:]
    rows = odd_rows + [(1000 + 100 * i + j, text, *rest) for i, text in enumerate(TEXTS) for j in range(12)]
    docs = make_documents(rows).withColumn("fim", F.lit("kept"))
    result = rearrange(docs).withColumn("back", restored(F.col("text"), F.col("fim_.form"))).collect()
    expected = [(row[0], *by_expression(row[0], row[1]), row[1] or "") for row in rows]
    assert sorted(map(repr, expected)) == sorted(repr((row.doc_id, *row["fim_"], row.text, row.back)) for row in result)
    assert {row["fim_"].form for row in result} == {"plain", "spm", "psm"} and {row.fim for row in result} == {"kept"}


def test_no_documents_give_none(no_documents):
    assert rearrange(no_documents).collect() == []


def test_digests_of_stored_documents(spark, odd_documents, odd_rows, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(row.doc_id, row.output_sha256, row.restored_sha256) for row in filled_in_documents(spark, str(tmp_path)).collect()}
    digest = [(row[0], by_expression(row[0], row[1])[-1], row[1] or "") for row in odd_rows]
    assert found == {(doc_id, *(sha256(x.encode()).hexdigest() for x in texts)) for doc_id, *texts in digest}
