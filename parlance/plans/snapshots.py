"""The conversations table kept current from the event log, bucket by bucket.

Conversations are spread over hash buckets. An update reads and rewrites only
the buckets that its events touch; the others stay where earlier updates wrote
them. Each update ends with one small file naming, for every bucket, the update
that wrote it last. Readers follow the newest such file, so an update shows
whole or not at all, and one that stopped is simply run again.

Events must reach a store in ``seq`` order, as an append-only log gives them,
and one update runs at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parlance.operators import conversations as ops
from parlance.session import materialize
from parlance.sources.tables import SCHEMAS, path_exists

# Buckets of a new store; a store keeps the number it began with.
BUCKETS = 256

STATE = SCHEMAS["chat_threads"] + ", last_seq BIGINT, turns ARRAY<STRUCT<role: STRING, content: STRING>>"
VERSION = "version BIGINT, buckets INT, written_by MAP<INT, STRING>"


def _newest(spark: SparkSession, store: str, buckets: int) -> Row:
    """The store's newest version: which update wrote each bucket last."""
    path = os.path.join(store, "versions")
    found = spark.read.schema(VERSION).parquet(path).orderBy(F.desc("version")).first() if path_exists(spark, path) else None
    return found or Row(version=0, buckets=buckets, written_by={})


def _read(spark: SparkSession, store: str, written_by: dict[int, str]) -> DataFrame:
    folders = [os.path.join(store, "states", f"update={update}", f"bucket={bucket}") for bucket, update in written_by.items()]
    return spark.read.schema(STATE).parquet(*folders) if folders else spark.createDataFrame([], STATE)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def current_conversations(spark: SparkSession, store: str) -> DataFrame:
    """The conversations as of the last finished update."""
    return _read(spark, store, _newest(spark, store, BUCKETS).written_by).select(*ops.THREAD_COLUMNS)


def update_snapshot(spark: SparkSession, events: DataFrame, store: str, buckets: int = BUCKETS) -> list[int]:
    """Apply new events to the conversations under ``store``; returns the
    buckets rewritten. Events applied before change nothing."""
    newest = _newest(spark, store, buckets)
    events = materialize(events)
    touched = {r[0] for r in events.select(_bucket("conversation_id", newest.buckets)).distinct().collect()}
    state = _read(spark, store, {b: u for b, u in newest.written_by.items() if b in touched})
    update = uuid.uuid4().hex
    folder = os.path.join(store, "states", f"update={update}")
    rows = ops.continue_snapshot(state, events).withColumn("bucket", _bucket("id", newest.buckets))
    rows.repartition("bucket").write.partitionBy("bucket").parquet(folder)
    # A bucket whose events created nothing has no rows and no folder.
    written = [r[0] for r in spark.read.schema("bucket INT").parquet(folder).distinct().collect()]
    version = (newest.version + 1, newest.buckets, {**newest.written_by, **{b: update for b in written}})
    spark.createDataFrame([version], VERSION).coalesce(1).write.mode("append").parquet(os.path.join(store, "versions"))
    return sorted(written)
