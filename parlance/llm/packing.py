"""Pack texts into training batches with as little padding as possible.

Texts are cut into pieces of at most ``max_tokens`` words. The histogram of
piece lengths over the whole corpus decides the length buckets: dynamic
programming finds the ``buckets`` upper bounds with the least padding in
total. Inside a bucket, every batch holds as many pieces as its token budget
allows at the bucket's padded length.

Batch numbers run without gaps through a bucket although no task ever sees a
whole bucket: pieces are numbered within hashed shards of about SHARD_ROWS
rows, and each shard starts where the shards before it end.

Every row holds its piece's own text, so a batch can be trained on as it is.
The code-point positions say where the piece stood; the pieces of a text
follow each other without gap or overlap, so they concatenate to it exactly.

Defined results: a null, empty or blank text is one piece of 0 tokens in the
smallest bucket, and a null one's piece is empty; repeated rows are packed as
often as they occur; an empty table gives no batches; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from parlance.llm.buffers import text_slices, word_bounds
from parlance.llm.components import checkpointed
from parlance.llm.statistics import FIRST_BYTE

MAX_TOKENS = 2048
BATCH_TOKENS = 32_768
BUCKETS = 16
SHARD_ROWS = 5_000


def cut_texts(docs: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, piece, start, end, n_tokens and text of every piece of every text of ``docs``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_type = batch.column("text").type
            for row, _, data, offsets in text_slices(batch, "text"):
                starts, _, text = word_bounds(data, offsets)
                n_words = np.bincount(text, minlength=len(offsets) - 1)
                pieces = np.maximum(1, -(-n_words // max_tokens))
                own = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first_word = (np.cumsum(n_words) - n_words)[own] + piece * max_tokens
                points = np.concatenate([[0], np.cumsum(FIRST_BYTE[data])])
                begin = np.where(piece == 0, offsets[:-1][own], np.append(starts, 0)[np.minimum(first_word, len(starts))])
                end = np.where(piece == pieces[own] - 1, offsets[1:][own], np.append(begin[1:], 0))
                # The pieces of a slice cover it without gaps, so each ends where the next begins.
                edges = np.append(begin, len(data)).astype(np.int64 if pa.types.is_large_string(text_type) else np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row + own)), "piece": piece,
                    "start": points[begin] - points[offsets[:-1][own]], "end": points[end] - points[offsets[:-1][own]],
                    "n_tokens": np.minimum(n_words[own] - piece * max_tokens, max_tokens),
                    "text": pa.Array.from_buffers(text_type, len(own), [None, pa.py_buffer(edges), pa.py_buffer(data)])})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece long, start long, end long, n_tokens long, text string")


def _one_more(least: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``least`` with one more range, and where that range begins, for every length.

    Longer lengths never want an earlier beginning. So the middle length's
    choice halves what the lengths on either side of it have to try.
    """
    total, choice = np.empty_like(least), np.zeros(len(least), dtype=np.int64)
    open_ranges = [(0, len(least) - 1, 0, len(least) - 1)]
    while open_ranges:
        low, high, first, last = open_ranges.pop()
        if low > high:
            continue
        middle = (low + high) // 2
        tried = slice(first, min(last, middle) + 1)
        padded = least[tried] + middle * (below[middle] - below[tried])
        best = int(padded.argmin())
        total[middle], choice[middle] = padded[best], first + best
        open_ranges += [(low, middle - 1, first, first + best), (middle + 1, high, first + best, last)]
    return total, choice


def best_bounds(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding.

    ``histogram[n]`` counts pieces of ``n`` tokens. ``least[j]`` is the least
    padded total of all pieces up to ``j`` tokens with the ranges used so far.
    """
    histogram = np.append(histogram, 0) if len(histogram) == 1 else histogram.copy()
    histogram[1] += histogram[0]  # an empty piece takes a token's room
    histogram[0] = 0
    top = len(histogram) - 1
    below = np.cumsum(histogram, dtype=np.float64)
    least = np.arange(top + 1) * below
    choices = []
    for _ in range(buckets - 1):
        least, choice = _one_more(least, below)
        choices.append(choice)
    bounds, at = [top], top
    for choice in reversed(choices):
        at = int(choice[at])
        bounds.append(at)
    return sorted({bound for bound in bounds if below[bound] > 0})


def pack(docs: DataFrame, max_tokens: int = MAX_TOKENS, batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS) -> DataFrame:
    """Every piece and its text with its bucket's padded length and its batch's number in that bucket."""
    pieces = checkpointed(cut_texts(docs, max_tokens))
    counted = pieces.groupBy("n_tokens").count().toPandas()
    if counted.empty:
        return pieces.select("*", F.lit(0).cast("long").alias("bucket_tokens"), F.lit(0).cast("long").alias("batch"))
    histogram = np.zeros(int(counted["n_tokens"].max()) + 1, dtype=np.int64)
    histogram[counted["n_tokens"]] = counted["count"]
    bounds = best_bounds(histogram, buckets)
    shards = max(1, int(histogram.sum()) // SHARD_ROWS)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound >= F.col("n_tokens")), 1)
    placed = pieces.withColumns({
        "bucket_tokens": bucket.cast("long"), "_id": F.monotonically_increasing_id()})
    # By the row's own number, so that equal rows spread too; it is stable, as the pieces are written.
    placed = placed.withColumn("_shard", F.pmod(F.xxhash64("_id"), F.lit(shards)))
    before = Window.partitionBy("bucket_tokens").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket_tokens", "_shard").count().select(
        "bucket_tokens", "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("bucket_tokens", "_shard").orderBy("doc_id", "piece", "end", "_id")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    return (
        placed.withColumn("_row", F.row_number().over(inside) - 1).join(offsets, ["bucket_tokens", "_shard"])
        .select(*pieces.columns, "bucket_tokens", F.floor((F.col("_before") + F.col("_row")) / per_batch).alias("batch"))
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Batches over the whole ``documents`` table."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
