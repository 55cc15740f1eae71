"""The toxicity classifier on held-out, invented documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from breadthlab.llm.toxicity import document_toxicity, language_thresholds, toxicity_score


@pytest.fixture(scope="module")
def labelled(spark, make_sentence):
    """Every fourth document holds one of three words (in changing forms) that make it toxic."""
    rows = []
    for i in range(1200):
        words = make_sentence(i, 40).split()
        if i % 4 == 0:
            words[i % 40] = ("zzbad", "zzawful", "zzworst")[i % 3] + words[0][:2]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id int, text string, toxic int")


def test_new_documents_are_told_apart(labelled):
    scored = labelled.withColumn("score", toxicity_score(labelled, labelled.where("doc_id < 900"), F.col("text")))
    result = scored.where("doc_id >= 900").collect()
    assert sum((row.score >= 0.5) == bool(row.toxic) for row in result) / len(result) > 0.95


def test_every_text_has_a_score(labelled, odd_documents, odd_rows, no_documents):
    score = toxicity_score(labelled, labelled, F.col("text"))
    result = odd_documents.select("text", score.alias("score")).collect()
    assert len(result) == len(odd_rows) and all(0 <= row.score <= 1 for row in result)
    assert len({row.score for row in result if not (row.text or "").strip()}) == 1
    assert no_documents.select(score).collect() == []


def test_one_label_is_not_enough(labelled):
    with pytest.raises(ValueError, match="toxic"):
        toxicity_score(labelled, labelled.where("toxic = 0"), F.col("text"))


def test_each_language_has_a_threshold_from_all_its_documents(spark):
    """Outputs of toxic and other documents lie elsewhere in the second language, which has few of them."""
    centres = {(0, 1): 3.0, (0, 0): -1.0, (1, 1): -2.0, (1, 0): -6.0}
    rows = [(i, (int(i % 100 < 4), centres[int(i % 100 < 4), i % 2] + i % 7 / 10), i % 2) for i in range(3000)]
    found = spark.createDataFrame(rows, "doc_id int, found struct<language: int, output: double>, toxic int")
    first, second, *rest = language_thresholds(found.drop("toxic"), found.select("doc_id", "toxic"))
    assert -0.4 < first < 3 and -5.4 < second < -2 and rest == pytest.approx([first] * 2)


def test_few_labels_are_enough_to_tell_most_apart(spark, labelled, tmp_path):
    """About 200 labels to learn from and to set thresholds with; the held-out documents are new."""
    labelled.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    labelled.where("doc_id < 250").select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    truth = {row.doc_id: row.toxic for row in labelled.collect()}
    result = [row for row in document_toxicity(spark, str(tmp_path)).collect() if row.held_out]
    toxic, other = ([row for row in result if truth[row.doc_id] == label] for label in (1, 0))
    above = sum(a.score > b.score for a in toxic for b in other) / len(toxic) / len(other)
    assert above > 0.85 and sum(row.predicted for row in other) < 0.1 * len(other)


def test_no_documents_give_none(spark, labelled, tmp_path):
    labelled.select("doc_id", "text").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    labelled.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    result = document_toxicity(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == ["doc_id", "held_out", "score", "predicted"]
