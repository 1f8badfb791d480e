"""Find documents with the same text by splitting on successive bytes.

This is radix partitioning from the most significant byte, spread over the
cluster. Documents are dealt by their first 8 bytes. A group that would be more
than one task's fair share is not moved: its first 64 bytes split it further,
then 512, and so on, until its parts are small or its texts have ended. A large
group whose texts have ended holds copies of one text; what it needs to know
(its size and its largest doc_id) comes from the counts that found it. Every
other group goes to one task, which splits it in the same way down to single
documents or ended texts. Equality follows from the bytes alone.

Defined results: a null text is an empty one; of copies that share the largest
doc_id too, one row stays; a null doc_id counts as smaller than any other; an
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parlance.llm.columns import keeping_others
from parlance.llm.components import checkpointed

#: Each level looks at this many times the bytes of the one before.
GROWTH = 8
#: What a row weighs beside its text.
ROW_BYTES = 100
#: Prefixes of large groups are sent to every executor up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 64 << 20


def reach(level: int) -> int:
    """How many leading bytes a level looks at."""
    return GROWTH ** (level + 1)


def equal_texts(texts: list[bytes]) -> Iterator[list[int]]:
    """Positions in ``texts``, one list for each different text."""
    groups = [(range(len(texts)), 0)]
    while groups:
        members, level = groups.pop()
        start, end = reach(level - 1) if level else 0, reach(level)
        parts = defaultdict(list)
        for member in members:
            parts[texts[member][start:end]].append(member)
        for digit, part in parts.items():
            if len(part) == 1 or len(digit) < end - start:
                yield part
            else:
                groups.append((part, level + 1))


def _marked(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    ids, numbers, _, texts = zip(*rows)
    keep, sizes = [None] * len(rows), [0] * len(rows)
    kept = [False] * len(rows)
    for group in equal_texts(texts):
        best = max(group, key=lambda i: (ids[i] is not None, ids[i], numbers[i]))
        kept[best] = True
        for i in group:
            keep[i], sizes[i] = ids[best], len(group)
    digests = [hashlib.sha256(text).hexdigest() for text in texts]
    return pa.record_batch([pa.array(values, field.type) for values, field in
                            zip((numbers, ids, keep, sizes, kept, digests), schema)], schema=schema)


def _split_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies among rows of (doc_id, row, level, bytes) that arrive group by group."""
    def group(row: tuple) -> tuple[int, bytes]:
        return row[2], row[3][:reach(row[2])]

    rows, schema = [], None
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        schema = pa.schema([("row", pa.int64()), ("doc_id", id_type), ("keep_id", id_type), ("group_size", pa.int64()),
                            ("kept", pa.bool_()), ("text_sha256", pa.string())])
        rows += zip(*(column.to_pylist() for column in batch.columns))
        # The last group may go on in the next batch.
        done = len(rows)
        while done and group(rows[done - 1]) == group(rows[-1]):
            done -= 1
        if done:
            yield _marked(rows[:done], schema)
            rows = rows[done:]
    if rows:
        yield _marked(rows, schema)


def _copies(rows: DataFrame) -> DataFrame:
    """(row, doc_id, keep_id, group_size, kept, text_sha256) for checkpointed rows of (row, doc_id, text)."""
    spark = rows.sparkSession
    weight = F.octet_length("bytes") + ROW_BYTES
    dealt = rows.select("doc_id", "row", F.lit(0).alias("level"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
                        F.lit(None).cast("long").alias("size"), F.lit(None).cast(rows.select(F.struct("doc_id", "row")).schema[0].dataType).alias("best"))
    total = dealt.agg(F.sum(weight)).first()[0] or 0
    fair_share = total / int(spark.conf.get("spark.sql.shuffle.partitions"))
    level = 0
    while True:
        prefix, ended = F.substring("bytes", 1, reach(level)), F.octet_length("bytes") < reach(level)
        groups = dealt.where(F.col("level") == level).groupBy(prefix.alias("_prefix"), ended.alias("_ended")).agg(
            F.sum(weight).alias("_weight"), F.count("*").alias("_size"), F.max(F.struct("doc_id", "row")).alias("_best"))
        # Not more groups than shuffle partitions can weigh over a fair share.
        large = checkpointed(groups.where(F.col("_weight") > fair_share).drop("_weight"))
        size = large.agg(F.sum(F.octet_length("_prefix") + ROW_BYTES)).first()[0]
        if size is None:
            break
        same = (F.col("level") == level) & (prefix == F.col("_prefix")) & (ended == F.col("_ended"))
        dealt = dealt.join(F.broadcast(large) if size <= BROADCAST_BYTES else large, same, "left").select(
            "doc_id", "row", F.when(~F.col("_ended"), level + 1).otherwise(F.col("level")).alias("level"), "bytes",
            F.when(F.col("_ended"), F.col("_size")).otherwise(F.col("size")).alias("size"),
            F.when(F.col("_ended"), F.col("_best")).otherwise(F.col("best")).alias("best"))
        level += 1

    prefix = F.expr("substring(bytes, 1, cast(pow({0}, level + 1) as int))".format(GROWTH))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    small = (
        dealt.where("size is null").withColumn("prefix", prefix).repartition("level", "prefix")
        .sortWithinPartitions("level", "prefix").select("doc_id", "row", "level", "bytes")
        .mapInArrow(_split_in_task, f"row long, doc_id {id_type}, keep_id {id_type}, group_size long, kept boolean, text_sha256 string"))
    if not level:
        return small
    return small.union(dealt.where("size is not null").select(
        "row", "doc_id", F.col("best.doc_id"), "size", F.col("best.row") == F.col("row"), F.sha2("bytes", 256)))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once, so that every pass sees the same number on a row."""
    return checkpointed(docs.withColumn("row", F.monotonically_increasing_id()))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, the one with the largest doc_id."""
    def work(docs: DataFrame) -> DataFrame:
        rows = _numbered(docs)
        return rows.join(_copies(rows.select("row", "doc_id", "text")).where("kept").select("row"), "row", "left_semi").drop("row")

    return keeping_others(docs, work)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which copy of its text stays, and how many there are."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return _copies(_numbered(docs)).drop("row")
