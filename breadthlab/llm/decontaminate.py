"""Find benchmark passages in training documents, and drop those documents or passages.

Texts are lower-cased (A-Z) and cut into words of letters, digits and non-ASCII characters.
Every run of 10 words of a benchmark item is a window; an item with fewer words is one
window. The windows' hashes are broadcast as a sorted array and each document's windows are
looked up in it. Every hit is verified on the words themselves before it counts; for that, the
items' words are broadcast once, as one text.

The benchmark is broadcast in blocks of bounded size: a benchmark larger than one block
costs one more pass over the documents for each further block, never a larger broadcast.

Defined results: a null or empty text has no words and is never hit; a null item text has no
windows; items with the same id count once; items without an id count as one item named "".
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.frames import free_name, per_batch, written
from breadthlab.llm.words import ALPHANUMERIC, Words, split_words
from breadthlab.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_CHARS = 16_000_000
SCAN_TYPE = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class WindowIndex:
    """The windows of a block of benchmark items: by size, sorted hashes, their items and places.

    text: the words of all items, each followed by a space; places are positions in it.
    """

    def __init__(self, ids: list[str], texts: pa.Array, size: int = WINDOW_WORDS) -> None:
        self.ids = ids
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        parts, length = [], 0
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            counts = words.counts
            owners = np.repeat(np.arange(words.rows.start, words.rows.stop, dtype=np.uint32), counts)
            part, places = spaced(words)
            for width in np.unique(np.minimum(counts[counts > 0], size)).tolist():
                hashes, first = words.windows(width)
                whole = counts[owners[first] - words.rows.start]
                chosen = (whole >= size) if width == size else (whole == width)
                hashes, first = hashes[chosen], first[chosen]
                found.setdefault(width, []).append((hashes, owners[first], (length + places[first]).astype(np.uint32)))
            parts.append(part)
            length += len(part)
        self.text = b"".join(parts)
        self.windows = {}
        for width, windows in found.items():
            hashes, owners, places = map(np.concatenate, zip(*windows, strict=True))
            order = np.argsort(hashes, kind="stable")
            keys, starts = np.unique(hashes[order], return_index=True)
            bounds = np.append(starts, len(order)).astype(np.uint32)
            self.windows[width] = keys, bounds, owners[order], places[order[starts]]

    def has(self, words: bytes, place: int) -> bool:
        """Whether these words, each followed by a space, stand at this place."""
        return self.text.startswith(words, place)


def spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """The words of a block, each followed by a space, and where each one starts."""
    sizes = words.ends - words.starts + 1
    places = np.cumsum(sizes) - sizes
    text = np.append(words.data, np.uint8(32))[np.arange(sizes.sum()) + np.repeat(words.starts - places, sizes)]
    text[places + sizes - 1] = 32
    return text.tobytes(), places


def phrase(words: Words, first: int, size: int) -> bytes:
    """The words of one window, each followed by a space."""
    spans = zip(words.starts[first : first + size].tolist(), words.ends[first : first + size].tolist(), strict=True)
    return b"".join(words.data[a:b].tobytes() + b" " for a, b in spans)


def scan_block(words: Words, index: WindowIndex) -> tuple[list[list[dict]], list[list[str]]]:
    """For each text of the block: the spans of words inside windows, and the items hit."""
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in words.counts]
    for width, (keys, starts, owners, places) in index.windows.items():
        hashes, first = words.windows(width)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hits = np.flatnonzero(keys[at] == hashes)
        texts = np.searchsorted(words.bounds, first[hits], side="right") - 1
        for key, begin, text in zip(at[hits].tolist(), first[hits].tolist(), texts.tolist(), strict=True):
            if index.has(phrase(words, begin, width), int(places[key])):
                covered[begin] += 1
                covered[begin + width] -= 1
                items[text].update(index.ids[i] for i in owners[starts[key] : starts[key + 1]].tolist())
    inside = np.concatenate([[False], np.cumsum(covered)[:-1] > 0, [False]])
    spans = []
    for low, high, hit in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), items, strict=True):
        if hit:
            part = np.concatenate([[False], inside[low + 1 : high + 1], [False]])
            edges = np.flatnonzero(part[1:] != part[:-1]).tolist()
            spans.append([{"first": a, "last": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        else:
            spans.append([])
    return spans, [sorted(hit) for hit in items]


def scanner(shared: Broadcast) -> Callable[[pa.Array], pa.Array]:
    """The function that scans one batch of texts for the windows of a broadcast index."""
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def scan(batch: pa.Array) -> pa.Array:
        counts, spans, items = [], [], []
        for words in split_words(batch, ALPHANUMERIC, lower=True):
            found = scan_block(words, shared.value)
            counts.extend(words.counts.tolist())
            spans.extend(found[0])
            items.extend(found[1])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "spans", "items"],
        )

    return scan


def benchmark_blocks(benchmark: DataFrame, size: int, block_chars: int) -> Iterator[WindowIndex]:
    """Indexes over the benchmark, each of about `block_chars` characters of items."""
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + chars // block_chars
    for number in range(count):
        part = benchmark.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == number).toArrow()
        yield WindowIndex(part["id"].to_pylist(), part["text"], size)


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, size: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS
) -> tuple[DataFrame, str]:
    """Add a column with each document's word count, hit spans (in words) and hit items.

    Returns the documents and the new column's name. `benchmark` has item_id and text.
    """
    name = free_name(docs, "benchmark_hits")
    context = docs.sparkSession.sparkContext
    for number, index in enumerate(benchmark_blocks(benchmark, size, block_chars)):
        shared = context.broadcast(index)
        hits = per_batch(partial(scanner, shared), SCAN_TYPE, F.col("text"))
        if number == 0:
            docs = docs.withColumn(name, hits)
        else:
            further = free_name(docs, "further_hits")
            docs = written(docs, "benchmark-hits").withColumn(further, hits)
            docs = docs.withColumn(name, joined_hits(F.col(name), F.col(further))).drop(further)
    return docs, name


def joined_hits(one: Column, other: Column) -> Column:
    """The hits of two blocks of the benchmark as one."""
    return F.struct(
        one["n_words"].alias("n_words"),
        F.concat(one["spans"], other["spans"]).alias("spans"),
        F.array_union(one["items"], other["items"]).alias("items"),
    )


def words_hit(spans: Column) -> Column:
    """How many words lie in at least one span."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], x["last"]).alias("upto"),
        ),
        lambda a: a["n"],
    )


def without_spans(text: str | None, spans: list) -> str | None:
    """The text without the words of the spans (numbered in words) and what stands between them."""
    if not text or not spans:
        return text
    edges = [match.span() for match in WORD.finditer(text)]
    kept, upto = [], 0
    for span in sorted(spans):
        kept.append(text[upto : max(upto, edges[span[0]][0])])
        upto = max(upto, edges[span[1] - 1][1])
    return "".join([*kept, text[upto:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, remove: str = "documents") -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    remove="documents" drops every document that is hit; remove="spans" keeps all
    documents and cuts the hit passages out of their texts.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned, hits = find_benchmark(docs, benchmark)
    if remove == "documents":
        return scanned.where(F.size(F.col(hits)["spans"]) == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
    cut = F.udf(without_spans, "string")(F.col("text"), F.col(hits)["spans"])
    clean = F.when(F.size(F.col(hits)["spans"]) == 0, F.col("text")).otherwise(cut)
    return scanned.withColumn("text", clean).select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and which items occur."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned, hits = find_benchmark(docs, read_table(spark, folder, "benchmark"))
    hits = F.col(hits)
    return scanned.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        words_hit(hits["spans"]).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hits["items"]), ","), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )
