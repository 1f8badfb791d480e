"""Remove passages that stand in the corpus more than once.

A byte goes when a string of LENGTH bytes around it also starts anywhere
else, in the same document or another. The search narrows in three steps:

1. Each string has an anchor, the 32 bytes in it with the smallest hash, so
   equal strings have equal anchors. Neighbouring strings mostly share one;
   together they are a span, and a document is a few spans a kilobyte.
2. Spans are counted by hash. One that occurs twice is repeated as a whole,
   and an anchor with a single kind of span needs no closer look.
3. What is left are spans where copies begin, end or differ. Each kind's text
   goes once to the task of its anchor, where a run-length index
   (:mod:`parlance.llm.runindex`) finds the strings that repeat.

Texts of a frequent anchor, such as the edge of a notice on millions of
pages, are dealt by the hash of single strings instead, so no task gets a
whole group.

Defined results: null and empty texts have no bytes; repeated rows repeat all
their strings, so rows of LENGTH bytes or more lose everything; removed runs
may cut a multi-byte character, as the rule is about bytes; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parlance.llm.buffers import RollingHash, text_slices
from parlance.llm.components import checkpointed
from parlance.llm.runindex import repeated_starts

LENGTH = 400
ANCHOR = 32
#: Kinds of span with one anchor that one task compares by their texts.
MAX_KINDS = 1000
#: Text indexed at once.
INDEX_BYTES = 1 << 20
#: Spans of documents are sent to every executor up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 64 << 20


def find_spans(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of string starts that share an anchor: text index, first start, number of starts, anchor and text hashes."""
    starts = len(data) - length + 1
    if starts <= 0:
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "strings", "anchor", "kind")}
    hashes, width = RollingHash(data), length - ANCHOR + 1
    at = np.arange(len(data) - ANCHOR + 1)
    grams = hashes.of(at, at + ANCHOR)
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << len(at).bit_length()) - 1)
    packed = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    packed[:len(at)] = (grams & ~low) | at.astype(np.uint64)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    whole = at[:starts] + length <= offsets[1:][text]
    heads = np.flatnonzero(whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    ends = np.minimum(np.append(heads[1:], starts), offsets[1:][text[heads]] - length + 1)
    return {
        "text": text[heads], "start": heads - offsets[:-1][text[heads]], "strings": ends - heads,
        "anchor": grams[anchor[heads]].view(np.int64), "kind": hashes.of(heads, ends + length - 1).view(np.int64)}


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under two hashes that tell rows apart even where ids repeat or are null."""
    return docs.select(F.xxhash64("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), "doc_id", "text")


def _spans(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch, "text"):
                found = find_spans(data, offsets)
                rows = pa.array(found.pop("text") + row)
                yield pa.record_batch({name: batch.column(name).take(rows) for name in ("_id", "_text")} | found)

    return docs.select("_id", "_text", "text").mapInArrow(find, "_id long, _text long, start long, strings long, anchor long, kind long")


def _with_lists(docs: DataFrame, lists: DataFrame, column: str, entry_bytes: int) -> DataFrame:
    """``docs`` left-joined with one row per document of ``lists``, whose ``column`` holds its spans."""
    small = (lists.agg(F.sum(F.size(column) * entry_bytes + 48)).first()[0] or 0) <= BROADCAST_BYTES
    return docs.join(F.broadcast(lists) if small else lists, ["_id", "_text"], "left")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of every span in ``wanted`` (_id, _text, start, strings, anchor, kind)."""
    lists = checkpointed(wanted.groupBy("_id", "_text").agg(
        F.collect_list(F.struct("start", "strings", "anchor", "kind", "frequent")).alias("spans")))
    begin = F.col("span.start").cast("int") + 1
    return (
        _with_lists(docs.select("_id", "_text", F.col("text").cast("binary").alias("bytes")), lists, "spans", 40).where("spans is not null")
        .select("bytes", F.explode("spans").alias("span"))
        .select("span.anchor", "span.kind", "span.frequent", F.substring("bytes", begin, (F.col("span.strings") + LENGTH - 1).cast("int")).alias("bytes"))
        .dropDuplicates(["anchor", "kind"])
    )


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among spans that arrive sorted by anchor, as runs of starts per span."""
    def repeats(group: list[tuple]) -> pa.RecordBatch:
        rows = [(kind, a, b) for (_, kind, _), flags in zip(group, repeated_starts([text for *_, text in group], LENGTH))
                for a, b in zip(*_runs(flags))]
        kinds, first, end = zip(*rows) if rows else ((), (), ())
        return pa.record_batch({"kind": pa.array(kinds, pa.int64()), "first": pa.array(first, pa.int64()), "end": pa.array(end, pa.int64())})

    group, size, last = [], 0, None
    for batch in batches:
        for anchor, kind, text in zip(*(batch.column(name).to_pylist() for name in ("anchor", "kind", "bytes"))):
            if anchor != last and size >= INDEX_BYTES:
                yield repeats(group)
                group, size = [], 0
            group.append((anchor, kind, text))
            size, last = size + len(text), anchor
    if group:
        yield repeats(group)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of every span by its hash, for anchors with too many kinds of span."""
    for batch in batches:
        for kind, text in zip(batch.column("kind").to_pylist(), batch.column("bytes").to_pylist()):
            at = np.arange(len(text) - LENGTH + 1)
            found = RollingHash(np.frombuffer(text, dtype=np.uint8)).of(at, at + LENGTH).view(np.int64)
            yield pa.record_batch({"string": found, "kind": np.full(len(at), kind), "first": at})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document (_id, _text) its runs of repeated string starts, as an array of (first, end)."""
    spans = checkpointed(_spans(docs))
    kinds = checkpointed(spans.groupBy("anchor", "kind").agg(
        F.count("*").alias("n"), F.min(F.struct("_id", "_text", "start", "strings")).alias("one")))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = kinds.join(several, "anchor").select("anchor", "kind", "one.*", (F.col("kinds") > MAX_KINDS).alias("frequent"))
    texts = checkpointed(_texts(docs, wanted))
    indexed = (texts.where("not frequent").select("anchor", "kind", "bytes").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index, "kind long, first long, end long"))
    strings = texts.where("frequent").select("kind", "bytes").mapInArrow(_strings, "string long, kind long, first long")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    singles = strings.join(twice, "string").select("kind", "first", (F.col("first") + 1).alias("end"))
    alone = kinds.where("n = 1").select("kind", "one.*")
    parts = indexed.union(singles).join(alone, "kind").select("_id", "_text", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))
    copies = spans.join(kinds.where("n > 1").select("anchor", "kind"), ["anchor", "kind"]).select(
        "_id", "_text", F.col("start").alias("first"), (F.col("start") + F.col("strings")).alias("end"))
    runs = parts.union(copies).groupBy("_id", "_text").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("runs"))
    return runs.mapInArrow(_joined, runs.schema)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs with those that touch made into one; a copied text is one run then, however long."""
    for batch in batches:
        joined = []
        for runs in batch.column("runs").to_pylist():
            own = runs[:1]
            for run in runs[1:]:
                if run["first"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], run["end"])
                else:
                    own.append(run)
            joined.append(own)
        yield batch.set_column(batch.schema.get_field_index("runs"), "runs", pa.array(joined, batch.schema.field("runs").type))


def _cut(text: bytes, runs: list[dict] | None) -> tuple[bytes, int, int]:
    """(kept bytes, removed bytes, removed runs) of one text."""
    kept, at, removed, spans = [], 0, 0, 0
    reach = -1
    for first, end in sorted((run["first"], run["end"] + LENGTH - 1) for run in runs or ()):
        if first > reach:
            kept.append(text[at:first])
            spans += 1
            removed += end - first
        else:
            removed += max(0, end - reach)
        reach = max(reach, end)
        at = reach
    return b"".join([*kept, text[at:]]), removed, spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every row of ``docs``."""
    keyed = _keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("bytes").fill_null(b"")
            kept, removed, spans = zip(*(_cut(text.as_py(), runs.as_py()) for text, runs in zip(texts, batch.column("runs")))) if len(batch) else ((), (), ())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(text.as_py()) for text in texts], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    runs = checkpointed(repeated_runs(keyed))
    kind = dict(docs.dtypes)["doc_id"]
    return (
        _with_lists(keyed, runs, "runs", 16).select("doc_id", F.col("text").cast("binary").alias("bytes"), "runs")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document of the ``documents`` table.

    ``text`` is the kept bytes as text; a character that a cut left incomplete shows as U+FFFD there.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
