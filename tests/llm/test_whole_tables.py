"""The jobs over whole tables, against plain loops over the same rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from breadthlab.llm.decontaminate import benchmark_overlap
from breadthlab.llm.main_text import page_main_text
from breadthlab.llm.mixing import source_mix
from breadthlab.llm.near_duplicates import near_duplicate_groups
from breadthlab.llm.personal_data import document_personal_data
from breadthlab.llm.sharding import balanced_shards
from breadthlab.llm.toxicity import document_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(result) -> dict:
    rows = result.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def windows(words: list[str], size: int) -> list[tuple]:
    """All runs of `size` words, or the whole as one if it is shorter but not empty."""
    size = min(size, len(words))
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []


def test_near_duplicate_groups(spark, folder, documents):
    sets = {i: set(windows(WORD.findall((row.text or "").translate(LOWER)), 5)) for i, row in documents.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicate_groups(spark, folder))
    assert len(set(group.values())) < len(group)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_balanced_shards(spark, folder, documents):
    found = by_id(balanced_shards(spark, folder))
    assert set(found) == set(documents)
    slots, sums, groups = defaultdict(list), Counter(), defaultdict(set)
    for i, row in found.items():
        data = (documents[i].text or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[row.shard].append(row.slot)
        sums[row.shard] += row.size
        groups[data].add(row.shard)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in groups.values())
    largest = max(sum(found[i].size for i in documents if (documents[i].text or "").encode() == data) for data in groups)
    assert max(sums.values()) - min(sums.values()) <= largest


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def fixed_spans(text: str) -> list[str]:
    """What the fixed patterns find, as kind:start:end."""
    tests = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (CARD, lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and passes_luhn(re.sub("[^0-9]", "", m))),
        "phone": (PHONE, lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, test) in tests.items() for m in pattern.finditer(text) if test(m[0])]


def test_document_personal_data(spark, folder, documents):
    found, seen = by_id(document_personal_data(spark, folder)), Counter()
    assert set(found) == set(documents)
    for i, row in found.items():
        spans = fixed_spans(documents[i].text or "")
        kinds = Counter(span.split(":")[0] for span in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        seen += kinds
    assert seen["email"] and seen["phone"]


def test_benchmark_overlap(spark, folder, documents):
    owners = defaultdict(set)
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        for window in windows(ALPHANUMERIC.findall((row.text or "").translate(LOWER)), 10):
            owners[window].add(str(row.item_id))
    found = by_id(benchmark_overlap(spark, folder))
    assert set(found) == set(documents) and any(row.contaminated for row in found.values())
    for i, row in found.items():
        words, hit, items = ALPHANUMERIC.findall((documents[i].text or "").translate(LOWER)), set(), set()
        for size in {len(window) for window in owners}:
            for at in range(len(words) - size + 1):
                if names := owners.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= names
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert row.items_sha256 == sha256(",".join(sorted(items)).encode()).hexdigest()


def test_source_mix(spark, folder, documents):
    sizes = {i: len(WORD.findall(row.text or "")) for i, row in documents.items()}
    sources: Counter = Counter()
    for i, row in documents.items():
        sources[row.source] += sizes[i]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weights = {source: (3, 1, 2)[place % 3] for place, source in enumerate(order)}
    targets, left, free = {}, 1.5 * sum(sources.values()), set(order)
    while full := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * sources[s]}:
        targets |= {s: 2.0 * sources[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    found, taken = by_id(source_mix(spark, folder)), Counter()
    assert set(found) == set(documents)
    for i, row in found.items():
        source = documents[i].source
        assert (row.size, row.source_size) == (sizes[i], sources[source]) and row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        taken[source] += row.taken
    longest = {s: max(sizes[i] for i, row in documents.items() if row.source == s) for s in sources}
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sources)


def test_document_toxicity(spark, folder, documents):
    found = by_id(document_toxicity(spark, folder))
    assert set(found) == set(documents)
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_page_main_text(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = page_main_text(spark, folder)
    assert found.where(F.col("n_chars") != F.char_length("text")).count() == 0
    rows = found.join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count() and sum(bool(row.text) for row in rows) > len(rows) / 2
    assert not any("<script" in row.text or "\n\n\n" in row.text for row in rows)
