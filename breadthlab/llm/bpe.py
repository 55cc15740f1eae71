"""Encode texts into token ids by byte-pair merges, and decode ids into text.

Gives the ids of the tokenizers library for the same tokenizer file, special tokens not added.
Text is normalised and split into pieces by the file's own rules; the pieces are merged many at
a time (:mod:`breadthlab.llm.pair_merges`). If the tokenizer drops white space, a text's
ids are those of its words, so each task merges every distinct word once and remembers it; at
most about REMEMBERED words are kept, and PIECES_AT_ONCE bounds what is merged together.

Defined results: a null or empty text has no ids; special tokens that stand in a text get their
own ids, as in the library; null or no ids decode to an empty text; repeated rows are encoded
alike; no row is dropped. Tokenizers other than byte-level pair models are an error.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from breadthlab.llm.frames import per_batch
from breadthlab.llm.pair_merges import PairMerges
from breadthlab.llm.words import NOT_SPACE, split_words
from breadthlab.sources.tables import read_table

REMEMBERED = 3_000_000
PIECES_AT_ONCE = 200_000
ANYTHING = np.ones(256, dtype=bool)
#: Stands for the first special token among the letters of pieces; byte-level letters are below it.
SPECIAL_LETTER = 0x200
DIGEST_TYPE = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


class Codec:
    """Encodes and decodes with one tokenizer, given as the text of its file."""

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        added = [token["content"] for token in rules["added_tokens"]]
        if any(token[kind] for token in rules["added_tokens"] for kind in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must stand for themselves")
        self.letters = {token: chr(SPECIAL_LETTER + i) for i, token in enumerate(added)}
        self.special = re.compile("|".join(f"({re.escape(token)})" for token in sorted(added, key=len, reverse=True)) or r"(?!)")
        ids = {self.letters[token["content"]]: token["id"] for token in rules["added_tokens"]}
        if not set(ByteLevel.alphabet()) <= set(rules["model"]["vocab"]):
            raise ValueError("only byte-level models are supported")
        self.merges = PairMerges(rules["model"], ids)
        self.by_word = self.pieces("a b\n1\t. é") == [x for word in "a b 1 . é".split() for x in self.pieces(word)]
        size = self.tokenizer.get_vocab_size()
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(size)])
        self.numbers = pa.array([str(i) for i in range(size)])
        self.forget()

    def forget(self) -> None:
        """Start with no words remembered: sorted hashes, the ids of all words, and where each word's lie."""
        self.known, self.entries = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.flat, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def plain_pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens, in letters that stand for bytes."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, each special token as a letter of its own."""
        if not self.special.search(text):
            return self.plain_pieces(text)
        parts = [part for part in self.special.split(text) if part]
        return [x for part in parts for x in ([self.letters[part]] if part in self.letters else self.plain_pieces(part))]

    def learn(self, words: dict[int, str]) -> None:
        """Merge new words, given by their hashes, and remember their ids."""
        keys = np.fromiter(words, np.uint64, len(words))
        order = np.argsort(keys)
        found = [self.pieces(word) for word in words.values()]
        ids, sizes = self.merges.apply([piece for pieces in found for piece in pieces])
        last = np.cumsum([0, *map(len, found)])
        ends = np.concatenate([[0], np.cumsum(sizes)])[last[1:]]
        number = len(self.starts) - 1 + order
        self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        at = np.searchsorted(self.known, keys[order])
        self.known, self.entries = np.insert(self.known, at, keys[order]), np.insert(self.entries, at, number)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """The places of the keys that are not remembered."""
        if not len(self.known):
            return np.arange(len(keys))
        return np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] != keys)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of ids of consecutive texts, with the number of ids of each text."""
        waiting, words_of_blocks = {}, []

        def finished() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if waiting:
                self.learn(waiting)
                waiting.clear()
            for keys, at, bounds in words_of_blocks:
                entries = self.entries[np.searchsorted(self.known, keys)][at]
                begin, sizes = self.starts[entries], self.starts[entries + 1] - self.starts[entries]
                upto = np.concatenate([[0], np.cumsum(sizes)])
                yield self.flat[np.repeat(begin - upto[:-1], sizes) + np.arange(upto[-1])], np.diff(upto[bounds])
            words_of_blocks.clear()
            if len(self.known) > REMEMBERED or not self.by_word:
                self.forget()

        for words in split_words(texts, NOT_SPACE if self.by_word else ANYTHING, lower=False):
            keys, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
            new = self.missing(keys)
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            waiting.update(zip(keys[new].tolist(), (words.data[a:b].tobytes().decode() for a, b in spans), strict=True))
            words_of_blocks.append((keys, at.astype(np.int32), words.bounds))
            if len(waiting) >= PIECES_AT_ONCE or not self.by_word:
                yield from finished()
        yield from finished()

    def joined(self, names: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Per text, the names of its ids with a space between them."""
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, names.take(pa.array(ids))), " ")

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that consecutive runs of ids stand for, special tokens included."""
        if self.tokenizer.decoder is None:
            return self.joined(self.tokens, ids, counts)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        return pa.array(self.tokenizer.decode_batch([part.tolist() for part in parts], skip_special_tokens=False), pa.string())


@lru_cache(maxsize=1)
def codec_of(definition: str) -> Codec:
    """The codec that all tasks of one Python worker share, with the words it remembers."""
    return Codec(definition)


def token_ids(text: Column | str, definition: str) -> Column:
    """The token ids of a text column; `definition` is the text of a tokenizer file."""

    def start():
        def encode(texts: pa.Array) -> pa.Array:
            blocks = [(np.empty(0, np.int32), np.empty(0, np.int64)), *codec_of(definition).encode(texts)]
            ids, counts = (np.concatenate(part) for part in zip(*blocks, strict=True))
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids.astype(np.int32)))

        return encode

    return per_batch(start, "array<int>", text)


def decoded_text(ids: Column | str, definition: str) -> Column:
    """The text of a column of token ids."""

    def start():
        def decode(lists: pa.Array) -> pa.Array:
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            return codec_of(definition).decode(lists.flatten().to_numpy(zero_copy_only=False), counts)

        return decode

    return per_batch(start, "string", ids)


def round_trip(text: Column | str, definition: str) -> Column:
    """Number and digest of a text's token ids, and the digest of the text decoded from them."""

    def start():
        codec = codec_of(definition)

        def digest(texts: pa.Array) -> list[str]:
            return [sha256(text.as_buffer()).hexdigest() for text in texts]

        def check(texts: pa.Array) -> pa.Array:
            found = [[], [], []]
            for ids, counts in codec.encode(texts):
                found[0] += counts.tolist()
                found[1] += digest(codec.joined(codec.numbers, ids, counts))
                found[2] += digest(codec.decode(ids, counts))
            kinds = (pa.int64(), pa.string(), pa.string())
            columns = [pa.array(part, kind) for part, kind in zip(found, kinds, strict=True)]
            return pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

        return check

    return per_batch(start, DIGEST_TYPE, text)


def encoded_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of their ids and of the text decoded from them."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", round_trip("text", definition).alias("found")).select("doc_id", "found.*")
