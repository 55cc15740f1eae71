"""The file format for token ids: a payload of raw ids and an index with keyed access.

A shard is two files. The payload holds the ids of all documents one after the other, as
little-endian unsigned integers of 2 bytes, or 4 for vocabularies over 65,536. The index is
a numpy archive: a minimal perfect hash maps each document key to a slot, which holds the
key's fingerprint and the number of its first document; `starts` holds where each document
begins in the payload, and `keys` the keys in file order for reading everything.
"""

from __future__ import annotations

import io

import numpy as np
from pyarrow import fs

from breadthlab.llm.perfect_hash import PerfectHash
from breadthlab.llm.words import mix

_MARK = np.uint64(0xA0761D6478BD642F)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """A 32-bit fingerprint of each key."""
    return (mix(keys.view(np.uint64) ^ _MARK) >> np.uint64(32)).astype(np.uint32)


def pack_index(keys: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """The index of a shard whose documents have these sorted keys and lengths (in ids)."""
    distinct, first = np.unique(keys, return_index=True)
    table = PerfectHash.build(distinct.view(np.uint64))
    slots = table.numbers(distinct.view(np.uint64))
    marks, documents = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.int64)
    marks[slots], documents[slots] = fingerprints(distinct), first
    out = io.BytesIO()
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    np.savez(out, width=width, keys=keys, starts=starts, bits=table.bits, sizes=table.sizes, marks=marks, documents=documents)
    return out.getvalue()


class TokenShard:
    """Reads one shard: `path` without the file endings .ids and .index."""

    def __init__(self, path: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(path)
        with self.files.open_input_file(f"{self.path}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        self.width, self.keys, self.starts = int(index["width"]), index["keys"], index["starts"]
        self.marks, self.documents = index["marks"], index["documents"]
        self.table = PerfectHash(index["bits"], index["sizes"])
        self.payload = self.files.open_input_file(f"{self.path}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document with each key, -1 for keys that the shard lacks."""
        keys = np.asarray(keys, dtype=np.int64)
        slots = self.table.numbers(keys.view(np.uint64))
        known = slots >= 0
        known[known] = self.marks[slots[known]] == fingerprints(keys[known])
        found = np.full(len(keys), -1, dtype=np.int64)
        found[known] = self.documents[slots[known]]
        return found

    def ids(self, document: int) -> np.ndarray:
        """The ids of one document, by its number in the shard."""
        start, end = self.starts[document : document + 2].tolist()
        self.payload.seek(start * self.width)
        return np.frombuffer(self.payload.read((end - start) * self.width), dtype=f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the (first) document with this key, or None."""
        document = int(self.find(np.array([key]))[0])
        return None if document < 0 else self.ids(document)
