"""Group documents whose SimHash fingerprints differ in a few bits.

Equal fingerprints are one node from the start, so a text copied a million
times costs one row. Different fingerprints meet through the binary Golay
code, in which every 23-bit word is at most 3 flips from exactly one codeword:

* a fingerprint is cut into three segments; if two differ in at most 4 bits,
  some two of their segments differ in at most 2 bits together;
* two words that differ in at most 2 bits share a word at most 1 flip from
  each. Decoding a pair of segments and all its single flips therefore gives
  both fingerprints a common pair of codeword indices.

These pairs of indices name buckets (about 30 a fingerprint). Fingerprints
meet in their buckets, where every link is verified by its exact bit distance.

Defined results: null and blank texts have fingerprint 0 and are linked like
any other; a null doc_id takes part but never names a component that has
another id; repeated rows share a component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parlance.llm.columns import keeping_others
from parlance.llm.components import checkpointed
from parlance.llm.fingerprints import with_fingerprint
from parlance.operators.components import connected

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Most fingerprints that one task compares with each other.
MAX_BUCKET = 20_000

#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
#: (first bit, bits) of the three segments; each is padded with zeros to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome: the word's polynomial remainder by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _corrections() -> np.ndarray:
    """For each of the 2048 syndromes, the only error of at most 3 bits that causes it."""
    flips = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :])
    errors = errors[np.bitwise_count(errors) <= 3]
    table = np.zeros(2048, dtype=np.int64)
    table[_remainder(errors)] = errors
    return table


CORRECTIONS = _corrections()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword at most 3 flips from each 23-bit word."""
    return (words ^ CORRECTIONS[_remainder(words)]) >> 11


def index_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) such that prints at most 4 bits apart share a key."""
    own, near = [], []
    for first, bits in SEGMENTS:
        word = (prints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64)
        flipped = np.sort(nearest_codeword(word[:, None] ^ (1 << np.arange(bits))), axis=1)
        own.append(nearest_codeword(word))
        fresh = (flipped != own[-1][:, None]) & np.column_stack([np.ones(len(word), bool), flipped[:, 1:] != flipped[:, :-1]])
        at, column = np.nonzero(fresh)
        near.append((at, flipped[at, column]))
    rows, keys = [], []
    for pair, (left, right) in enumerate(((0, 1), (0, 2), (1, 2))):
        (left_at, left_near), (right_at, right_near) = near[left], near[right]
        rows += [np.arange(len(prints)), left_at, right_at]
        keys += [pair << 24 | x for x in (own[left] << 12 | own[right], left_near << 12 | own[right][left_at],
                                          own[left][right_at] << 12 | right_near)]
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links of at most MAX_BITS that connect whatever such links connect among ``prints``, and no more."""
    links, waiting = [], prints
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            own = reached.pop()
            near = np.bitwise_count(waiting ^ own) <= MAX_BITS
            links += [(own, other) for other in waiting[near]]
            reached += list(waiting[near])
            waiting = waiting[~near]
    return links


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside every bucket of fingerprints; rows arrive sorted by bucket."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(heads, len(keys)))
        pairs = heads[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= MAX_BITS]
        more = [link for head, size in zip(heads[sizes > 2], sizes[sizes > 2]) for link in spanning_links(prints[head:head + size])]
        found = np.concatenate([np.stack([prints[pairs], prints[pairs + 1]], axis=1), np.array(more, np.uint64).reshape(-1, 2)])
        return pa.record_batch({"a": found[:, 0].view(np.int64) if len(found) else np.zeros(0, np.int64),
                                "b": found[:, 1].copy().view(np.int64) if len(found) else np.zeros(0, np.int64)})

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, np.asarray(batch.column("bucket"))])
        prints = np.concatenate([prints, np.asarray(batch.column("print")).view(np.uint64)])
        # The last bucket may go on in the next batch.
        done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if done:
            yield links(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
    if len(keys):
        yield links(keys, prints)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links within MAX_BITS that connect the fingerprints of ``prints`` (one column, distinct).

    A bucket yields a spanning forest instead of all its pairs. One with more
    than MAX_BUCKET fingerprints is cut into blocks, and each two blocks
    meet in a bucket of their own.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0))
            rows, keys = index_keys(values.view(np.uint64))
            yield pa.record_batch({"key": keys, "print": values[rows]})

    keyed = prints.mapInArrow(emit, "key long, print long")
    large = checkpointed(keyed.groupBy("key").count().where(F.col("count") > MAX_BUCKET))
    if large.isEmpty():
        dealt = keyed.withColumnRenamed("key", "bucket")
    else:
        blocks = F.coalesce(F.ceil(F.col("count") * 2 / MAX_BUCKET), F.lit(1))
        own = F.pmod(F.xxhash64("print"), F.col("blocks"))
        dealt = (
            keyed.join(large, "key", "left").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print"))
    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_link, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(prints: DataFrame) -> DataFrame:
    """Add component_id, the smallest doc_id reachable, and root, one fingerprint that
    names the component, to rows of (doc_id, fingerprint)."""
    prints = checkpointed(prints)
    smallest = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    roots = connected(close_fingerprints(smallest.select("fingerprint"))).toDF("fingerprint", "root")
    linked = smallest.join(roots, "fingerprint")
    names = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(names, "root").select("fingerprint", "root", "component_id")
    classes = smallest.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return prints.join(classes, "fingerprint")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    prints = with_fingerprint(docs, SHINGLE_WORDS).drop("text")
    return components(prints).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, the one with the smallest doc_id."""
    return keeping_others(docs, _one_of_each)


def _one_of_each(docs: DataFrame) -> DataFrame:
    # Written once, so that a row's number means the same row in both places.
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = components(with_fingerprint(rows.select("_row", "doc_id", "text"), SHINGLE_WORDS).drop("text"))
    chosen = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best"))
    return rows.join(chosen.select("best._row"), "_row", "left_semi").drop("_row")
