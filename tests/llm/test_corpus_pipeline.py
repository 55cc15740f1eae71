"""The pipeline from tables on disk to shards."""

from __future__ import annotations

import corpus_pipeline


def test_stages_remove_what_they_should(spark, make_documents, make_sentence, tmp_path):
    rest = [None] * 5
    rows = [(i, make_sentence(i, 100), "en", f"s{i % 2}", *rest) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", *rest), (101, "too short", "en", "s0", *rest), (102, None, None, None, *rest)]
    rows += [(103, f"{make_sentence(700, 60)} {make_sentence(701, 12)}", "en", "s1", *rest)]
    make_documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", make_sentence(701, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result} <= set(range(60)) and len(result) >= 60
    assert max(row["shard_"] for row in result) < 24


def test_no_documents_pass_through(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
