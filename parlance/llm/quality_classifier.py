"""Score documents for quality with boosted trees over their text statistics.

The model learns from a bounded sample of labelled documents and then scores
every document. Only statistics of the text enter a score: never its labels,
language, source or id.

Defined results: null and empty texts are scored like any other (all their
statistics are zero); labels that are null or name no document teach nothing;
several labels of one document count as their minimum; with no labels, or of
one kind only, every score is the same; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parlance.llm import boosting
from parlance.llm.buffers import text_slices
from parlance.llm.statistics import CAPITALS, DIGITS, MARKS, SMALL, STOPS, SYMBOLS, TextCounts

#: Most labelled documents the trees are fitted on, taken by the order of a hash of their ids.
TRAINING_ROWS = 20_000

FEATURES = ("words", "word_length", "symbols", "capitals", "small_letters", "digits", "stops", "exclamations",
            "lines", "repeated_lines", "repeated_words", "repeated_single_words")


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; shares are per byte, word or line."""
    counts = TextCounts(data, offsets)
    size = np.maximum(np.diff(offsets), 1)
    words = np.maximum(counts.n_words, 1)
    lines, repeated_lines = counts.lines()
    return np.stack([
        np.log1p(counts.n_words), counts.word_chars() / words, counts.count(SYMBOLS) / size,
        counts.count(CAPITALS) / size, counts.count(SMALL) / size, counts.count(DIGITS) / size,
        counts.count(STOPS) / words, counts.count(MARKS) / words,
        lines / words, repeated_lines / np.maximum(lines, 1),
        counts.repeated_words() / words, counts.repeated_words(1) / words,
    ], axis=1).astype(np.float64)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Fit on at most ``rows`` labelled documents; ``labels`` has doc_id and a 0/1 label."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, "text"):
                values = features(data, offsets)
                yield pa.record_batch({"label": batch.column("label")[start:end]} | dict(zip(FEATURES, values.T.copy())))

    taught = (
        labels.toDF("doc_id", "label").where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(taught), "doc_id").select("text", "label")
        .mapInArrow(describe, "label int, " + ", ".join(f"{name} double" for name in FEATURES))
        .toPandas().sort_values(["label", *FEATURES])
    )
    return boosting.fit(sample[list(FEATURES)].to_numpy(), sample["label"].to_numpy())


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """doc_id, held_out, score and the predicted label of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, "text"):
                chance = shared.value.probability(features(data, offsets))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[start:end], "held_out": batch.column("held_out")[start:end],
                    "score": chance, "predicted": (chance >= 0.5).astype(np.int32)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        judge, f"doc_id {kind}, held_out boolean, score double, predicted int")


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score the ``documents`` table by what ``labels.quality`` teaches, a third of the documents held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score(docs, train(docs, labels.select("doc_id", "quality")))
