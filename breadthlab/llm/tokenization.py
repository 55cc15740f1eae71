"""Encode texts with a given tokenizer file and write the ids as shards of binary files.

Documents are ranged by doc_id over the shards, so the shards in order hold all ids in
ascending doc_id order. Each task streams its ids into files of its own name; a manifest,
written after them by Spark, lists the files that count. A task that is repeated after a
lost executor leaves files that no manifest names.

Defined results: a null or empty text has only the end id; documents without a doc_id come
first, under the smallest 64-bit key; repeated ids are all written, in the order of their
texts' hashes, and keyed access finds the first; an empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breadthlab.llm.frames import written
from breadthlab.llm.token_shards import TokenShard, pack_index
from breadthlab.llm.words import NOT_SPACE, split_words
from breadthlab.sources.store import run_folder
from breadthlab.sources.tables import read_table

END_ID = 2
NO_ID = -(1 << 63)
CACHED_WORDS = 3_000_000
WORDS_AT_ONCE = 5_000
MANIFEST = "path string, first_id bigint, n_docs bigint, n_ids bigint"


class Encoder:
    """Encodes texts with a tokenizer of the tokenizers library.

    If the tokenizer drops white space, a text's ids are those of its words, one after the
    other. Each word is then encoded once and remembered by its hash, which is many times
    faster. At most about CACHED_WORDS words are remembered.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self.whole("a b\n1\t. é") == [x for word in "a b 1 . é".split() for x in self.whole(word)]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.forget()

    def forget(self) -> None:
        """Start with no words remembered: sorted hashes, the ids of all words, and where each word's lie."""
        self.known, self.entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.flat, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def whole(self, text: str) -> list[int]:
        """The ids of one text, encoded as it is."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words, many in one text, and remember their ids; `keys` are their sorted hashes."""
        flat, counts = [self.flat], []
        for first in range(0, len(words), WORDS_AT_ONCE):
            part = words[first : first + WORDS_AT_ONCE]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0, *[len(word) + 1 for word in part]])
            places = np.array([start for start, _ in found.offsets], dtype=np.int64)
            counts.append(np.bincount(np.searchsorted(begins, places, side="right") - 1, minlength=len(part)))
            flat.append(np.array(found.ids, dtype=np.uint32))
        number = len(self.starts) - 1 + np.arange(len(keys), dtype=np.int32)
        self.flat = np.concatenate(flat)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])
        at = np.searchsorted(self.known, keys)
        self.known, self.entries = np.insert(self.known, at, keys), np.insert(self.entries, at, number)

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of ids, each document's followed by `end`, with the documents' lengths."""
        if not self.by_word:
            for text in texts.to_pylist():
                ids = [*self.whole(text or ""), end]
                yield np.array(ids, dtype=np.uint32), np.array([len(ids)])
            return
        for words in split_words(texts, NOT_SPACE, lower=False):
            keys, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.forget()
            new = ~np.isin(keys, self.known, assume_unique=True)
            if new.any():
                spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
                self.learn(keys[new], [words.data[a:b].tobytes().decode() for a, b in spans])
            entries = self.entries[np.searchsorted(self.known, keys)][at]
            begin, sizes = self.starts[entries], self.starts[entries + 1] - self.starts[entries]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.flat[np.repeat(begin - upto[:-1], sizes) + np.arange(upto[-1])]
            yield np.insert(ids, upto[words.bounds[1:]], end), np.diff(upto[words.bounds]) + 1


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The encoder that all tasks of one Python worker share, with the words it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END_ID) -> DataFrame:
    """Write the ids of all documents below `folder`; returns the manifest, one row per shard.

    `tokenizer` is the text of a tokenizer file. The manifest has path, first_id, n_docs and
    n_ids. `docs` has doc_id and text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = encoder_of(tokenizer), f"{folder}/{uuid.uuid4().hex}"
        files, place = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(place), recursive=True)
        keys, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        with files.open_output_stream(f"{place}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0).to_numpy(zero_copy_only=False))
                for ids, counts in encoder.encode(batch.column(1), end):
                    out.write(ids.astype(f"<u{encoder.width}").tobytes())
                    lengths.append(counts)
        all_keys, all_lengths = np.concatenate(keys), np.concatenate(lengths)
        if len(all_keys):
            with files.open_output_stream(f"{place}.index") as out:
                out.write(pack_index(all_keys, all_lengths, encoder.width))
            row = {"path": path, "first_id": int(all_keys[0]), "n_docs": len(all_keys), "n_ids": int(all_lengths.sum())}
            yield pa.RecordBatch.from_pylist([row])

    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    ranged = docs.select(key.alias("key"), "text").repartitionByRange("key")
    ordered = ranged.sortWithinPartitions("key", F.xxhash64("text"))
    return written(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document in the files: key, start (ids of all documents before it), n_tokens and ids_crc32.

    Every document is looked up by its key through its shard's index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["path"])
                found = shard.find(shard.keys)
                again = np.arange(len(found)) - np.searchsorted(shard.keys, shard.keys)
                sums = [zlib.crc32(shard.ids(i).astype("<u4").tobytes()) for i in (found + again).tolist()]
                yield pa.record_batch(
                    [pa.array(shard.keys), pa.array(row["before"] + shard.starts[:-1]), pa.array(np.diff(shard.starts)), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents, and return per document what the files hold."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    manifest = write_token_files(read_table(spark, folder, "documents"), definition, run_folder(spark, "tokens"))
    found = read_token_files(manifest)
    doc_id = F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id")
    return found.select(doc_id, "start", "n_tokens", "ids_crc32")
