"""Mix documents of several sources to target weights by systematic sampling.

Each source has a target in words, and each of its documents the same expected number of
copies: the target over the source's size. The expected copies are summed up over the
source's documents in order of length, one random offset is added, and a document is taken
once for every whole number that its part of the sum crosses. So no document is taken more
often than its expectation rounded up, and short and long documents alike come near their
share. A few very long documents can still move a small source away from its target, so of
several random offsets each source uses the one that comes nearest.

Targets split the budget by weight. No target exceeds a multiple of its source's size; what
lies above is shared out again among the others.

Defined results: a null source is a source of its own; null and empty texts have no words
but are sampled like any other; repeated rows are sampled one by one; the same documents
give the same mix on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.frames import free_name, numbered, small_table, written
from breadthlab.sources.tables import read_table

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2
OFFSETS = 16
#: Expected copies are whole multiples of 1 / SCALE, so that their sums are exact.
SCALE = 1 << 20


def word_count(text: Column) -> Column:
    """Words separated by spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], budget: float) -> dict[str | None, float]:
    """Words to take from each source: `budget` times all words, shared by weight within the limits."""
    left, open_sources = budget * sum(sizes.values()), set(sizes)
    targets = dict.fromkeys(sizes, 0.0)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        share = {s: left * weights[s] / total for s in open_sources}
        above = {s for s in open_sources if share[s] > MOST_COPIES * sizes[s]}
        if not above:
            return targets | share
        for source in above:
            targets[source] = float(MOST_COPIES * sizes[source])
            left -= targets[source]
        open_sources -= above
    return targets


def repeating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """WEIGHTS in turn for the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: WEIGHTS[i % len(WEIGHTS)] for i, source in enumerate(ordered)}


def copies_taken(number: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed between the sums of expected copies before and after a document."""
    before = offset + rate * number
    return F.shiftright(before + rate, 20) - F.shiftright(before, 20)


def random_offset(trial: int) -> Column:
    """One of the offsets that a source may use, in units of 1 / SCALE."""
    return F.pmod(F.xxhash64("source", F.lit(trial)), F.lit(SCALE))


def with_copies(
    docs: DataFrame, size: str, key: Column, weights: dict[str | None, float] | None = None, budget: float = BUDGET
) -> tuple[DataFrame, str]:
    """Add a column with what the mix does with each document; returns its name too.

    The column has source_size, target and copies. `docs` has source and the column `size`;
    `key` tells documents apart. One row per source is collected, as each has its own weight.
    """
    sizes = {row.source: row.size for row in docs.groupBy("source").agg(F.sum(size).alias("size")).collect()}
    targets = source_targets(sizes, weights or repeating_weights(list(sizes)), budget)
    rates = {s: int(SCALE * targets[s] / sizes[s]) if sizes[s] else 0 for s in sizes}
    mix, number, length, key_name = (free_name(docs, x) for x in ("mix", "mix_number", "mix_length", "mix_key"))

    def joined(frame: DataFrame, rows: list[tuple], kind: str) -> DataFrame:
        table = small_table(docs.sparkSession, rows, kind).select(F.struct("*").alias(mix))
        return frame.join(F.broadcast(table), F.col("source").eqNullSafe(F.col(mix)["source"]))

    docs = docs.withColumn(length, F.floor(8 * F.log2(F.col(size) + F.lit(1.0)))).withColumn(key_name, key)
    narrow = numbered(docs.select("source", size, length, key_name), number, ["source"], [length], F.col(key_name))
    narrow = joined(narrow, [(s, rates[s]) for s in rates], "source string, rate bigint")
    trials = [copies_taken(F.col(number), F.col(mix)["rate"], random_offset(k)) * F.col(size) for k in range(OFFSETS)]
    sums = narrow.groupBy("source").agg(F.array(*[F.sum(x) for x in trials]).alias("taken")).collect()
    best = {row.source: min(range(OFFSETS), key=lambda k, row=row: abs(row.taken[k] - targets[row.source])) for row in sums}

    docs = numbered(docs, number, ["source"], [length], F.col(key_name))
    kind = "source string, source_size bigint, target double, rate bigint, trial int"
    docs = joined(docs, [(s, sizes[s], targets[s], rates[s], best[s]) for s in sizes], kind)
    offset = F.pmod(F.xxhash64("source", F.col(mix)["trial"]), F.lit(SCALE))
    copies = copies_taken(F.col(number), F.col(mix)["rate"], offset)
    return docs.withColumn(mix, F.col(mix).withField("copies", copies)).drop(number, length, key_name), mix


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, budget: float = BUDGET) -> DataFrame:
    """The mixed documents, each repeated as often as it is taken, with their own columns."""
    size = free_name(docs, "mix_words")
    sized = docs.withColumn(size, word_count(F.col("text")))
    taken, mix = with_copies(sized, size, F.struct("doc_id", F.xxhash64("text")), weights, budget)
    repeat = free_name(taken, "mix_repeat")
    copies = F.col(mix)["copies"]
    taken = taken.where(copies > 0).withColumn(repeat, F.explode(F.sequence(F.lit(1).cast("bigint"), copies)))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text"))
    taken, mix = with_copies(written(docs, "word-counts"), "size", F.struct("doc_id", "text"))
    mix = F.col(mix)
    return taken.select(
        "doc_id", "size", mix["source_size"].alias("source_size"), mix["target"].alias("target"), (mix["copies"] * F.col("size")).alias("taken")
    )
