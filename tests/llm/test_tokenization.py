"""Token files hold what the tokenizers library gives, and find documents by key."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from breadthlab.llm.perfect_hash import PerfectHash
from breadthlab.llm.token_shards import TokenShard
from breadthlab.llm.tokenization import Encoder, read_token_files, write_token_files

NASTY = ["don't STOPİ ſ ΑΣ", "a <|endoftext|> b<|startoftext|>c", "x\x1cy\x85z​ ́e", "", "  ", "日本語 テキスト🙂 'Ll it'S\t1234", None]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, request.param), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_the_library(definition):
    whole = Tokenizer.from_str(definition)
    blocks = list(Encoder(definition).encode(pa.array(NASTY), 2))
    expected = [[*whole.encode(text or "", add_special_tokens=False).ids, 2] for text in NASTY]
    assert np.concatenate([ids for ids, _ in blocks]).tolist() == [x for ids in expected for x in ids]
    assert np.concatenate([lengths for _, lengths in blocks]).tolist() == [len(ids) for ids in expected]


def test_files_hold_all_documents_in_order(odd_documents, odd_rows, definition, tmp_path):
    whole = Tokenizer.from_str(definition)
    manifest = write_token_files(odd_documents, definition, f"file://{tmp_path}")
    result = sorted(read_token_files(manifest).collect(), key=lambda row: row.start)
    assert [row.key for row in result] == sorted(-(1 << 63) if row[0] is None else row[0] for row in odd_rows)
    assert [row.start for row in result] == np.cumsum([0, *[row.n_tokens for row in result]])[:-1].tolist()
    texts = {row[0]: row[1] for row in odd_rows}
    for row in result[1:]:
        ids = [*whole.encode(texts[row.key] or "", add_special_tokens=False).ids, 2]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    shard = TokenShard(manifest.where("first_id <= 20").orderBy("first_id", ascending=False).first().path)
    assert shard.get(int(shard.keys[-1])).tolist()[-1] == 2 and shard.get(10**15) is None


def test_no_documents_give_an_empty_manifest(no_documents, definition, tmp_path):
    manifest = write_token_files(no_documents, definition, f"file://{tmp_path}")
    assert manifest.collect() == [] and read_token_files(manifest).collect() == []


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).permutation(50_000).astype(np.uint64)
    assert np.sort(PerfectHash.build(keys).numbers(keys)).tolist() == list(range(50_000))
    assert PerfectHash.build(keys[:0]).numbers(keys[:3]).tolist() == [-1, -1, -1]
