"""Keep documents that read like trusted text.

Two multinomials over hashed word unigrams and bigrams are counted: one over
the whole corpus, one over its trusted part. A document's score is the mean
log-likelihood ratio of its n-grams between the two; documents scoring below
a fixed threshold are rejected, as are very short and very repetitive ones.

Both counts are sums of one fixed-size vector per task, so what reaches the
driver is two vectors of ``buckets`` numbers whatever the corpus size.

Defined results: a null or blank text has no words, score 0 and fails the
length rule; repeated rows are judged alike, each on its own; an empty corpus
gives an empty result; an empty trusted part leaves only the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parlance.llm.buffers import mix, text_slices
from parlance.llm.columns import keeping_others
from parlance.llm.statistics import SYMBOLS, TextCounts

BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Mean log-likelihood ratio per n-gram below which a document is rejected.
MIN_SCORE = -0.07
#: N-grams by which each bucket is drawn towards a ratio of one; rare ones then say little.
SMOOTHING = 100.0
#: Most trusted ids sent to every executor (8 bytes each); beyond it the mark is joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _ngrams(counts: TextCounts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text index) of every word and every pair of neighbouring words."""
    words, text = counts.words, counts.text
    same = np.flatnonzero(text[1:] == text[:-1])
    pairs = mix(words[same] * np.uint64(3) + words[same + 1])
    keys = np.concatenate([words, pairs])
    return (keys & np.uint64(buckets - 1)).astype(np.int64), np.concatenate([text, text[same]])


def ngram_log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, log of its trusted over its corpus probability.

    ``docs`` has doc_id and text, ``trusted_ids`` one column of doc ids.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            trusted = np.asarray(batch.column("trusted").fill_null(False))
            for start, end, data, offsets in text_slices(batch, "text"):
                keys, text = _ngrams(TextCounts(data, offsets), buckets)
                sums[0] += np.bincount(keys, minlength=buckets)
                sums[1] += np.bincount(keys[trusted[start:end][text]], minlength=buckets)
        seen = np.flatnonzero(sums[0])
        yield pa.record_batch({"bucket": seen, "corpus": sums[0][seen], "trusted": sums[1][seen]})

    marks = trusted_ids.toDF("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    if marks.count() <= BROADCAST_IDS:
        marks = F.broadcast(marks)
    counted = (
        docs.select("doc_id", "text").join(marks, "doc_id", "left").select("text", "trusted")
        .mapInArrow(count, "bucket long, corpus long, trusted long")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
    ).toPandas()
    corpus, trusted = np.zeros(buckets), np.zeros(buckets)
    corpus[counted["bucket"]] = counted["corpus"]
    trusted[counted["bucket"]] = counted["trusted"]
    share = trusted.sum() / max(corpus.sum(), 1)
    if not share:
        return np.zeros(buckets)
    return np.log((trusted + SMOOTHING * share) / (corpus + SMOOTHING) / share)


def score_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, the base counts, both verdicts and the score of every row of ``docs``."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, "text"):
                yield pa.record_batch({"doc_id": batch.column("doc_id")[start:end], **_verdicts(data, offsets, table.value, min_score)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, score double")


def _verdicts(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray, min_score: float) -> dict[str, np.ndarray]:
    counts = TextCounts(data, offsets)
    keys, text = _ngrams(counts, len(ratios))
    score = np.bincount(text, ratios[keys], counts.n) / np.maximum(np.bincount(text, minlength=counts.n), 1)
    repeated = counts.repeated_words()
    failed = (counts.n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * counts.n_words)
    return {
        "n_words": counts.n_words, "word_chars": counts.word_chars(), "n_symbols": counts.count(SYMBOLS),
        "n_dup_lines": counts.lines()[1], "n_repeat_words": repeated,
        "base_failed": failed, "kept": ~failed & (score >= min_score), "score": score,
    }


def keep_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, "text"):
                yield batch.slice(start, end - start).filter(pa.array(_verdicts(data, offsets, table.value, min_score)["kept"]))

    return keeping_others(docs, lambda rows: rows.mapInArrow(keep, rows.schema))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_documents(docs, ngram_log_ratios(docs, trusted_documents(spark, root)))
