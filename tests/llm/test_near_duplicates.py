"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from breadthlab.llm.minhash import BANDS, HASHES, ROWS, fingerprint, joining_links, least_matches, matrix, packed_shingles, similar
from breadthlab.llm import near_duplicates
from breadthlab.llm.near_duplicates import MISS_PROBABILITY, grouped, keep_one_of_each, near_duplicate_groups


def shingle_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_all_pairs(rows: list[tuple]) -> dict[int, int]:
    """The smallest doc_id that links of at least 85 % reach from each doc_id."""
    sets = [(row[0], shingle_set(row[1])) for row in rows]
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        a, b = sets[i][1], sets[j][1]
        if a & b and 100 * len(a & b) >= 85 * len(a | b):
            old, new = group[j], group[i]
            group = [new if x == old else x for x in group]
    least = {}
    for (doc, _), x in zip(sets, group, strict=True):
        if doc is not None:
            least[x] = min(least.get(x, doc), doc)
    return {doc: least[x] for (doc, _), x in zip(sets, group, strict=True) if doc is not None}


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(make_documents, make_sentence, odd_rows):
    base = make_sentence(99, 200)
    near = [(100 + i, changed(base, [i * 7, (i * 13 + 60) % 200]), "en", "s", *[None] * 5) for i in range(25)]
    rows = odd_rows + near
    found = grouped(make_documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == groups_by_all_pairs(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {row[0]: len(shingle_set(row[1])) for row in rows}


def test_one_of_each_group_stays(odd_documents, odd_rows):
    kept = [row.doc_id for row in keep_one_of_each(odd_documents).collect()]
    assert len(kept) == len(set(kept))
    assert {1, 2, 3, 4, 6, 10} <= set(kept) and not {5, 7, None} & set(kept)


def test_signatures_agree_as_often_as_shingles(make_sentence):
    base = make_sentence(5, 2000)
    texts = pa.array([base, changed(base, list(range(0, 200, 10)))])
    found = matrix(fingerprint(texts).field("signature"), np.uint8, HASHES)
    a, b = shingle_set(texts[0].as_py()), shingle_set(texts[1].as_py())
    assert abs((found[0] == found[1]).mean() - len(a & b) / len(a | b)) < 0.06
    sets = packed_shingles(texts)
    assert similar(sets[:1], sets[1:], 90).to_pylist() == [len(a & b) >= 0.9 * len(a | b)]


def test_bounds_seldom_reject_pairs_at_the_limit():
    random = np.random.default_rng(1)
    matches = np.cumsum(random.random((20_000, HASHES)) < 0.85, axis=1)[:, 31::32]
    assert (matches < least_matches(0.85, 1e-3)).any(axis=1).mean() < 0.01


def test_all_batches_together_lose_no_more_than_the_bands():
    matches = np.cumsum(np.random.default_rng(2).binomial(32, 0.85, (1_000_000, HASHES // 32)), axis=1)
    lost = (matches < least_matches(0.85, MISS_PROBABILITY)).any(axis=1).mean()
    assert lost <= (1 - 0.85**ROWS) ** BANDS


def test_a_bucket_returns_no_more_links_than_it_joins_groups(make_sentence):
    base = make_sentence(7, 300)
    texts = pa.array([changed(base, [5 * i]) for i in range(40)] + [make_sentence(i, 300) for i in range(40)])
    prints = fingerprint(texts)
    bands = prints.field("bands").to_pylist()
    bucket = max({band[0] for band in bands}, key=lambda key: sum(key == band[0] for band in bands))
    rows = [i for i, band in enumerate(bands) if band[0] == bucket]
    members = pa.table({
        "node": rows, "root": rows, "block": [0] * len(rows), "bucket": [bucket] * len(rows),
        "bands": prints.field("bands").take(rows), "signature": prints.field("signature").take(rows), "shingles": packed_shingles(texts).take(rows),
    })
    assert len(rows) > 10 and len(joining_links(members, least_matches(0.85, MISS_PROBABILITY), 85)) == len(rows) - 1


def test_small_blocks_give_the_same_groups(make_documents, make_sentence, monkeypatch):
    """Copies that differ from each other by up to twice the limit: a chain that only links between blocks complete."""
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)
    made = np.random.default_rng(4)
    base = make_sentence(98, 150)
    rows = [(i, changed(base, made.choice(150, made.integers(0, 4), replace=False).tolist()), "en", "s", *[None] * 5) for i in range(60)]
    assert {r.doc_id: r.component_id for r in grouped(make_documents(rows)).collect()} == groups_by_all_pairs(rows)


def test_a_column_named_like_the_key_stays(make_documents, odd_rows):
    docs = make_documents(odd_rows).withColumnRenamed("key", "document_key")
    assert {row.document_key for row in keep_one_of_each(docs).collect()} == {"k"}


def test_stored_documents_by_the_registered_columns(spark, make_documents, odd_rows, tmp_path):
    rows = [row for row in odd_rows if row[0] is not None]
    make_documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = groups_by_all_pairs(rows)
    found = near_duplicate_groups(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted((row[0], len(shingle_set(row[1])), expected[row[0]], expected[row[0]] == row[0]) for row in rows)
