"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from breadthlab.llm import bpe
from breadthlab.llm.bpe import Codec, decoded_text, encoded_documents, token_ids

# Made up for the test: special tokens inside texts, runs of one letter, unusual letters and white space.
TEXTS = [
    "don't STOPİ ſ ΑΣ", "a <|endoftext|> b<|startoftext|>c", "x\x1cy\x85z​ ́e", "", "  ", None, "aaaaaaa aaaa aaa !!!!!!",
    "日本語 テキスト🙂 'Ll it'S\t1234", "<|endoftext|><|endoftext|>", " né ligne", "word " * 3000,
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, request.param), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("at_once", [3, 200_000])
def test_ids_equal_the_library(definition, odd_rows, monkeypatch, at_once):
    monkeypatch.setattr(bpe, "PIECES_AT_ONCE", at_once)
    monkeypatch.setattr(bpe, "REMEMBERED", 10 * at_once)
    whole, codec = Tokenizer.from_str(definition), Codec(definition)
    texts = TEXTS + [row[1] for row in odd_rows] + TEXTS
    blocks = list(codec.encode(pa.array(texts)))
    ids, counts = (np.concatenate(part) for part in zip(*blocks, strict=True))
    expected = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    decoded = [text for block in blocks for text in codec.decode(*block).to_pylist()]
    assert decoded == [whole.decode(part, skip_special_tokens=False) for part in expected]


def test_columns_of_ids_and_texts(spark, definition):
    whole = Tokenizer.from_str(definition)
    texts = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    rows = texts.select("text", token_ids("text", definition).alias("ids"))
    rows = rows.select("*", decoded_text("ids", definition).alias("back")).collect()
    for row in rows:
        assert row.ids == whole.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == whole.decode(row.ids, skip_special_tokens=False)


def test_digests_of_stored_documents(spark, odd_documents, odd_rows, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    whole = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, *_ in odd_rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)))
    assert sorted(map(repr, map(tuple, encoded_documents(spark, str(tmp_path)).collect()))) == sorted(map(repr, expected))


def test_no_documents_give_none(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert encoded_documents(spark, str(tmp_path), os.environ.get("TOKENIZER_DIR")).collect() == []
