"""Rank all documents for each query text by the terms they share.

Documents that look the same to the queries are scored once. Only the terms of
the queries matter, so each document becomes a bag: how often it holds which of
them. Documents with the same bag and the same length norm form a class (found
by hash, verified by the bag itself); a class is scored once against all queries
and then stands for its members, smallest doc_id first. No query needs more than
``k`` members of one class, so classes keep only those.

Queries are taken in groups of bounded size, and each group reads all
documents; the time goes into scoring, which grows with queries times classes.

Defined results: texts without a term, null ones included, match nothing; a
repeated query row is answered as often as it stands there; a null doc_id ranks
behind the others of its score; empty tables give no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from parlance.llm.components import checkpointed

TOP = 10
#: Terms are runs of letters, digits and characters beyond ASCII; everything else separates them.
SEPARATED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Most queries, and about the most bytes of their texts, in one group.
GROUP_QUERIES, GROUP_BYTES = 500, 128 << 10
#: Cells of a task's class-by-term matrix.
CELLS = 2 << 20


def terms(text: str | bytes | None) -> list[bytes]:
    """The text's terms in order, with A to Z as small letters."""
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(SEPARATED).split()


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, bag) of every document with a term: its length in terms, and its
    query terms as 32-bit pairs of number and frequency."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found, often = np.unique(np.array([vocabulary[w] for w in words if w in vocabulary], np.int32), return_counts=True)
                lengths.append(len(words))
                bags.append(np.column_stack([found, often]).astype(np.int32).tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(lengths, pa.int64()), "bag": pa.array(bags, pa.binary())})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, f"doc_id {id_type}, n long, bag binary").where("n > 0")


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, frequency) of all bags in a batch."""
    bags = batch.column("bag").to_pylist()
    pairs = np.frombuffer(b"".join(bags), np.int32).reshape(-1, 2)
    return np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags]), pairs[:, 0], pairs[:, 1].astype(np.int64)


def _document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.bincount(_pairs(batch)[1], minlength=size) for batch in batches), np.zeros(size, np.int64))
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": held, "held": total[held]})

    counts = bags.select("bag").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    frequencies = np.zeros(size, np.int64)
    frequencies[counts["term"]] = counts["held"]
    return frequencies


def _classes(bags: DataFrame, documents: int, length: int, k: int) -> DataFrame:
    """(bag, m, members): documents with equal bag and length norm, by their ``k`` smallest ids."""
    norm = F.expr(f"25 + (75 * n * {documents}L) div {length}L")
    keyed = bags.where(F.octet_length("bag") > 0).select("doc_id", "bag", norm.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
    smallest = Window.partitionBy("hash", "bag", "m").orderBy(F.asc_nulls_last("doc_id"))
    first = keyed.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k)
    return first.groupBy("hash", "bag", "m").agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members")).drop("hash")


def _best(classes: DataFrame, weights: np.ndarray, wanted: np.ndarray, k: int) -> DataFrame:
    """(query, score, members) of the ``k`` best classes of each query in every task.

    ``wanted`` holds how often each query (column) names each term (row).
    Classes arrive by their smallest doc_id, so of equal scores the first wins,
    and the ``k`` best documents are always within the ``k`` best classes.
    """
    # Doubles multiply fast and are exact as long as no score can reach 2^53.
    exact = np.float64 if 1e6 * weights.max(initial=0) * wanted.sum(axis=0).max(initial=0) < 2**53 else np.int64
    wanted = wanted.astype(exact)
    members = classes.schema["members"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in range(wanted.shape[1])]
        least = np.zeros(wanted.shape[1])
        seen = 0
        for whole in batches:
            for start in range(0, whole.num_rows, max(1, CELLS // len(weights))):
                batch = whole.slice(start, max(1, CELLS // len(weights)))
                row, term, often = _pairs(batch)
                norm = np.asarray(batch.column("m"))[row]
                matrix = np.zeros((batch.num_rows, len(weights)), exact)
                matrix[row, term] = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * norm))
                scores = matrix @ wanted
                for at, query in zip(*np.nonzero(scores > least)):
                    entry = int(scores[at, query]), -seen - int(at), batch.column("members")[int(at)]
                    if len(best[query]) < k:
                        heapq.heappush(best[query], entry)
                    else:
                        heapq.heappushpop(best[query], entry)
                least = np.array([found[0][0] if len(found) == k else 0 for found in best])
                seen += batch.num_rows
        found = [(query, entry[0], entry[2].as_py()) for query, entries in enumerate(best) for entry in entries]
        if found:
            queries, points, docs = zip(*found)
            yield pa.record_batch({"query": pa.array(queries, pa.int64()), "score": pa.array(points, pa.int64()),
                                   "members": pa.array(docs, whole.schema.field("members").type)})

    ordered = classes.sortWithinPartitions(F.asc_nulls_last(F.col("members")[0]["doc_id"]))
    return ordered.mapInArrow(score, f"query long, score long, members {members}")


def _search(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``search`` for one group of queries, rows of (item_id, text, row)."""
    spark = docs.sparkSession
    named = [terms(query["text"]) for query in queries]
    vocabulary = {term: at for at, term in enumerate(dict.fromkeys(term for own in named for term in own))}
    wanted = np.zeros((len(vocabulary), len(queries)), np.int64)
    for column, own in enumerate(named):
        np.add.at(wanted[:, column], [vocabulary[term] for term in own], 1)
    bags = checkpointed(_bags(docs, vocabulary))
    documents, length = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1)))
                        for held in _document_frequencies(bags, len(vocabulary))], np.int64)
    best = _best(_classes(bags, documents, max(length, 1), k), weights, wanted, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.select("query", "score", F.explode("members.doc_id").alias("doc_id")).withColumn("rank", F.row_number().over(order))
    numbers = spark.createDataFrame([(at, query["row"]) for at, query in enumerate(queries)], "query long, row long")
    return ranked.where(F.col("rank") <= k).join(F.broadcast(numbers), "query").select("row", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by doc_id.
    """
    queries = checkpointed(queries.select("item_id", "text", F.monotonically_increasing_id().alias("row")))
    rows, size = queries.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-rows // GROUP_QUERIES), -(-size // GROUP_BYTES))
    found = None
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).collect()
        part = _search(docs, own, k)
        found = part if found is None else found.union(part)
    return found.join(queries.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
