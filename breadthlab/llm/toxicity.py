"""Score documents for toxicity with a convolutional text classifier.

The classifier reads whole texts, in lower case, as hashed words. It is trained on at most
TRAINING_DOCUMENTS labelled documents, those whose ids have the smallest hashes. All labelled
documents set a threshold for each language, told by its most common short words; the score
is shifted so that every language's threshold lies at 0.5.

Defined results: null and empty texts get the score of a text without words; repeated rows
get equal scores; without labelled documents of both kinds, fitting is an error; no
documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.frames import per_batch, written
from breadthlab.llm.text_cnn import BUCKETS, TextCnn, Texts
from breadthlab.llm.words import ALPHANUMERIC, split_words
from breadthlab.sources.tables import read_table

TRAINING_DOCUMENTS = 6000
HELD_OUT_FOLDS = 5
PRIOR_EXAMPLES = 20
#: Outputs are counted in steps of 1 / STEPS, up to FARTHEST on both sides of 0.
STEPS, FARTHEST = 50, 40
#: The most common short words of each language that gets a threshold of its own.
COMMON_WORDS = {
    "en": "the of and to in is that it was for on are with as he be at by this from",
    "de": "der die und den das ist nicht ein sich mit dem auf für von zu im es auch als an",
    "fr": "le les et des est une du que pour dans qui sur pas au par plus avec il ne ce",
    "es": "el los que y del se las por un para con una su al lo como más pero sus no",
}


def common_words() -> np.ndarray:
    """Which buckets hold common words of which language: (buckets, languages)."""
    table = np.zeros((BUCKETS, len(COMMON_WORDS)), dtype=np.float32)
    for column, words in enumerate(COMMON_WORDS.values()):
        for found in split_words(pa.array([words]), ALPHANUMERIC, lower=True):
            table[Texts.of(found).buckets[:, 0], column] = 1
    table[0] = 0
    return table


def language(common: np.ndarray, texts: Texts) -> np.ndarray:
    """The language with most common words in each text, by its place in COMMON_WORDS."""
    if len(texts.bounds) < 2:
        return np.empty(0, dtype=np.int64)
    return np.add.reduceat(common[texts.buckets[:, 0]], texts.bounds[:-1], axis=0).argmax(axis=1)


def best_threshold(counts: np.ndarray) -> float:
    """The output that gives the best F1 for label 1, from counts by step of the output and label."""
    down = counts[::-1]
    hits, chosen = np.cumsum(down[:, 1]), np.cumsum(down.sum(axis=1))
    best = int((2 * hits / np.maximum(chosen + hits[-1], 1e-9)).argmax())
    below = np.flatnonzero(down[best + 1 :].sum(axis=1))
    gap = int(below[0]) if len(below) else 0
    return (len(counts) - 1 - best - gap / 2 - STEPS * FARTHEST) / STEPS


def language_thresholds(scored: DataFrame, labels: DataFrame) -> list[float]:
    """Per language, the output from which a text counts as toxic.

    `scored` has doc_id and found (language, output); `labels` has doc_id and toxic. All their
    documents are counted, by language, step of the output and label. Each language's counts
    are joined by the common ones, scaled to PRIOR_EXAMPLES toxic documents, so a language
    with few examples stays near the common threshold. With few examples in all, thresholds
    stay near 0, the network's own limit, which weighs as much as PRIOR_EXAMPLES of them.
    """
    step = F.floor((F.col("found.output") + FARTHEST) * STEPS)
    step = F.greatest(F.lit(0), F.least(F.lit(2 * FARTHEST * STEPS - 1), step)).cast("int")
    rows = scored.join(labels, "doc_id").groupBy(F.col("found.language").alias("language"), step.alias("step"), "toxic")
    counted = rows.agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros((len(COMMON_WORDS), 2 * FARTHEST * STEPS, 2))
    place = tuple(counted[name].to_numpy().astype(np.int64) for name in ("language", "step", "toxic"))
    counts[place] = counted["n"].to_numpy()
    common = counts.sum(axis=0)
    if not common[:, 1].any():
        return [0.0] * len(counts)
    toxic = common[:, 1].sum()
    return [best_threshold(own + common * PRIOR_EXAMPLES / toxic) * toxic / (toxic + PRIOR_EXAMPLES) for own in counts]


def fit_network(texts: pa.ChunkedArray, labels: np.ndarray) -> TextCnn:
    """Train the network on labelled texts."""
    if len(np.unique(labels)) < 2:
        raise ValueError("training needs toxic and other documents")
    parts = [Texts.of(words) for words in split_words(texts, ALPHANUMERIC, lower=True)]
    ends = np.cumsum([0, *[p.bounds[-1] for p in parts]])
    bounds = np.concatenate([[0], *[p.bounds[1:] + end for p, end in zip(parts, ends[:-1], strict=True)]])
    every = Texts(np.concatenate([p.buckets for p in parts]), bounds)
    del parts
    return TextCnn().fit(every, labels)


def reader(shared: Broadcast) -> Callable[[pa.Array], pa.Array]:
    """The function that finds language and output of one batch of texts with a broadcast network."""
    network = shared.value
    tables, common = network.tables(), common_words()

    def read(batch: pa.Array) -> pa.Array:
        languages, outputs = [np.empty(0, np.int32)], [np.empty(0)]
        for words in split_words(batch, ALPHANUMERIC, lower=True):
            texts = Texts.of(words)
            languages.append(language(common, texts).astype(np.int32))
            outputs.append(network.logits(tables, texts).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (languages, outputs)], names=["language", "output"])

    return read


def known_labels(labels: DataFrame) -> DataFrame:
    """One label, 0 or 1, for each labelled doc_id."""
    return labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def training_labels(known: DataFrame) -> DataFrame:
    """At most TRAINING_DOCUMENTS labels, those whose ids have the smallest hashes."""
    return written(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "training-labels")


def training_sample(docs: DataFrame, chosen: DataFrame) -> pa.Table:
    """Texts and labels of the chosen documents; of several texts with one id, the first in order is taken."""
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return texts.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", F.col("toxic").cast("double").alias("toxic")).toArrow()


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Callable[[Column], Column], DataFrame, list[float]]:
    """What finds language and output of a text, those of all documents (doc_id, found), and the thresholds."""
    known = known_labels(labels)
    chosen = training_labels(known)
    sample = training_sample(docs, chosen)
    shared = docs.sparkSession.sparkContext.broadcast(fit_network(sample["text"], sample["toxic"].to_numpy()))
    find = partial(per_batch, partial(reader, shared), "struct<language: int, output: double>")
    scored = written(docs.select("doc_id", find(F.col("text")).alias("found")), "toxicity")
    return find, scored, language_thresholds(scored, known)


def score(found: Column, thresholds: list[float]) -> Column:
    """Scores from 0 to 1; from 0.5 on a text counts as toxic."""
    limits = F.array(*[F.lit(x) for x in thresholds])
    # Within transform, `found` is computed once for both of its fields.
    return F.transform(F.array(found), lambda x: 1 / (1 + F.exp(limits[x["language"]] - x["output"])))[0]


def toxicity_score(docs: DataFrame, labels: DataFrame, text: Column) -> Column:
    """The score of `text`, learnt from documents (doc_id, text) and labels (doc_id, toxic).

    Labels other than 0 and 1 are left out.
    """
    find, _, thresholds = fit(docs, labels)
    return score(find(text), thresholds)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Per document: whether it is held out from training, its score and the predicted label."""
    docs = read_table(spark, folder, "documents")
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(False).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT_FOLDS == 0
    _, found, thresholds = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = found.select("doc_id", held_out.alias("held_out"), score(F.col("found"), thresholds).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
