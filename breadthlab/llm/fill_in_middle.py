"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two units, each a word with the white space before it; white space at the
end of the text is a unit of its own. The parts then follow each other as prefix, suffix,
middle, or as suffix, prefix, middle, each behind its marker. Where a document is cut, and
whether at all, follows from its doc_id and the seed, so every run gives the same texts.

Units are found on the UTF-8 bytes, eight at a time. Each 64-bit word gets a mark on the last
byte of every unit by arithmetic on the whole word. Counting the marks of each word and summing
up tells which word holds a given unit's end, and a multiplication finds it inside that word.

Defined results: null and empty texts, and those that contain a marker, stay plain, a null one
as an empty text; documents without a doc_id all use the same draws; repeated rows are cut
alike; no row is dropped; white space is space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.frames import free_name, per_batch
from breadthlab.llm.words import blocks
from breadthlab.sources.tables import read_table

SEED = 42
#: Percent of the documents that are rearranged, and of these, percent with the suffix first.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
MARKERS = ("<P>", "<S>", "<M>")

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_REST = ~_TOP
_BYTE, _LAST_BYTE, _TOP_BIT = np.uint64(8), np.uint64(56), np.uint64(7)


def space_marks(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is white space, for eight bytes in each word."""
    low = words & _REST
    lines = (low + _EACH * np.uint64(0x80 - 0x09)) & ~(low + _EACH * np.uint64(0x80 - 0x0E))
    blanks = ~((low ^ (_EACH * np.uint64(0x20))) + _REST)
    return (lines | blanks) & ~words & _TOP


def character_marks(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that begins a character."""
    return (~words | (words << np.uint64(1))) & _TOP


class Marks:
    """Marked bytes of a run of 64-bit words, with rank and select."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many bytes before each place are marked."""
        word, inside = places >> 3, (places & 7).astype(np.uint64) * _BYTE
        part = self.marks[word] & ((np.uint64(1) << inside) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The places of the marked bytes with these numbers, counted from 1."""
        word = np.searchsorted(self.before, numbers) - 1
        upto = (self.marks[word] >> _TOP_BIT) * _EACH
        reached = ((upto | _TOP) - (numbers - self.before[word]).astype(np.uint64) * _EACH) & _TOP
        return word * 8 + 8 - np.bitwise_count(reached)


def unit_marks(words: np.ndarray, offsets: np.ndarray) -> Marks:
    """Marks on the last byte of every unit; text i holds the bytes offsets[i]:offsets[i + 1]."""
    spaces = space_marks(words)
    following = spaces >> _BYTE
    following[:-1] |= spaces[1:] << _LAST_BYTE
    marks = following & ~spaces
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(marks, last >> 3, np.uint64(0x80) << ((last & 7).astype(np.uint64) * _BYTE))
    return Marks(marks)


def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.StructArray:
    """Per text, its number of units and the characters in its prefix and middle.

    `one` and `other` are whole numbers; modulo the number of units and one, they are the
    units after which the text is cut.
    """
    found = [np.empty((3, 0), np.int64)]
    draws = [x.to_numpy(zero_copy_only=False) for x in (one, other)]
    for rows, data, offsets in blocks(texts):
        padded = np.zeros(len(data) // 8 * 8 + 8, dtype=np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        ends, characters = unit_marks(words, offsets), Marks(character_marks(words))
        earlier = ends.rank(offsets)
        units = np.diff(earlier)
        cuts = np.sort([draw[rows] % (units + 1) for draw in draws], axis=0)
        places = np.broadcast_to(offsets[:-1], cuts.shape).copy()
        places[cuts > 0] = ends.select((earlier[:-1] + cuts)[cuts > 0]) + 1
        lengths = np.diff(characters.rank(np.stack([offsets[:-1], *places])), axis=0)
        found.append(np.stack([units, *lengths]))
    n, prefix, middle = np.concatenate(found, axis=1)
    return pa.StructArray.from_arrays([pa.array(x) for x in (n, prefix, middle)], names=["n", "prefix_chars", "middle_chars"])


def draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document's id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = SEED, percent: int = REARRANGED_PERCENT,
              suffix_first: int = SUFFIX_FIRST_PERCENT, markers: Sequence[str] = MARKERS) -> DataFrame:
    """The documents with their text rearranged, and the column fim.

    fim has n (units), form (plain, psm or spm), prefix_chars and middle_chars (null if plain).
    `docs` has doc_id and text; a column fim of its own is kept, the new one then is fim_.
    """
    prefix_mark, suffix_mark, middle_mark = markers
    where, whether, order = draws(seed)[:2], *draws(seed)[2:]
    text, fim = F.coalesce("text", F.lit("")), free_name(docs, "fim")
    found = per_batch(lambda: cut, "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>", text, *where)
    plain = (text == "") | (whether % 100 >= percent)
    for marker in markers:
        plain = plain | text.contains(marker)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    docs = docs.withColumn(fim, found)
    first, second = F.col(fim)["prefix_chars"], F.col(fim)["middle_chars"]
    docs = docs.withColumn(fim, F.struct(
        F.col(fim)["n"].alias("n"),
        form.alias("form"),
        F.when(~plain, first).alias("prefix_chars"),
        F.when(~plain, second).alias("middle_chars"),
    ))
    first, second = (F.col(fim)[name].cast("int") for name in ("prefix_chars", "middle_chars"))
    prefix = F.concat(F.lit(prefix_mark), F.substr(text, F.lit(1), first))
    suffix = F.concat(F.lit(suffix_mark), F.substr(text, first + second + 1))
    middle = F.concat(F.lit(middle_mark), F.substr(text, first + 1, second))
    shape = F.col(fim)["form"]
    made = F.when(shape == "plain", text).when(shape == "spm", F.concat(suffix, prefix, middle))
    return docs.withColumn("text", made.otherwise(F.concat(prefix, suffix, middle)))


def restored(text: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text before it was rearranged, from the rearranged one and its form."""
    prefix_mark, suffix_mark, middle_mark = markers

    def between(start: str, end: str) -> Column:
        return F.substr(F.substring_index(text, end, 1), F.lit(len(start) + 1))

    def after(marker: str) -> Column:
        return F.substr(text, F.char_length(F.substring_index(text, marker, 1)) + len(marker) + 1)

    def behind(start: str, end: str) -> Column:
        rest = after(start)
        return F.substring_index(rest, end, 1)

    psm = F.concat(between(prefix_mark, suffix_mark), after(middle_mark), behind(suffix_mark, middle_mark))
    spm = F.concat(behind(prefix_mark, middle_mark), after(middle_mark), between(suffix_mark, prefix_mark))
    return F.when(form == "plain", text).when(form == "psm", psm).otherwise(spm)


def filled_in_documents(spark, folder: str) -> DataFrame:
    """Per document: how it was cut, and digests of the rearranged text and of the one restored from it."""
    docs = rearrange(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "fim.*",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
