"""Call figures of each hour, published once and for good.

Logs stream in by the time they were stored, which may be long after the call
finished. An hour of calls stays open for ``grace`` after its end; the first
log stored at or after that closes it, and its figures never change again. What
decides is a log's own time, not the micro-batch it came in, so any split of
the stream publishes the same figures. Logs of closed hours, and those whose
finish time cannot be read, are set aside with the reason.

Between micro-batches only the sums of open hours are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.text import hour_bucket, parse_iso
from parlance.session import materialize
from parlance.sources.tables import SCHEMAS, path_exists

SUMS = "calls BIGINT, errors BIGINT, latency BIGINT, total_tokens BIGINT"
#: Sums of open hours, and one row without an hour for the latest storing time so far.
OPEN_SCHEMA = f"hour TIMESTAMP, reached TIMESTAMP, {SUMS}"
HOURS_SCHEMA = "hour_bucket STRING, calls BIGINT, errors BIGINT, avg_latency DOUBLE, total_tokens BIGINT"


class HoursSink:
    """``foreachBatch`` target that writes published hours, logs set aside and
    open sums under ``out``, one folder per micro-batch each.

    It reads what the micro-batch before left, so one that runs again after a
    failure writes the same rows to the same folders.
    """

    def __init__(self, out: str, grace: str = "1 hour"):
        self.out, self.grace = out, grace

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.out, name, f"batch={batch_id}"))

    def __call__(self, logs: DataFrame, batch_id: int) -> None:
        spark = logs.sparkSession
        hour = F.date_trunc("hour", parse_iso(F.col("finished_at")))
        closes = F.col("hour") + F.expr(f"INTERVAL 1 hour + INTERVAL {self.grace}")
        reason = F.when(F.col("hour").isNull(), "unparseable").when(F.col("created_at") >= closes, "late")
        judged = materialize(logs.withColumn("hour", hour).withColumn("reason", reason))
        self._write(judged.where("reason is not null").drop("hour"), "set_aside", batch_id)

        new = judged.where("reason is null").groupBy("hour").agg(
            F.count("*").alias("calls"), F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
            F.sum("latency_ms").alias("latency"), F.sum(F.coalesce("total_tokens", F.lit(0))).alias("total_tokens"))
        reached = judged.agg(F.max("created_at").alias("reached"))
        sums = [F.sum(c.split()[0]).alias(c.split()[0]) for c in SUMS.split(", ")]
        open_hours = materialize(
            self._left_by(spark, batch_id - 1).unionByName(new, allowMissingColumns=True).unionByName(reached, allowMissingColumns=True)
            .groupBy("hour").agg(F.max("reached").alias("reached"), *sums).coalesce(1))
        latest = open_hours.agg(F.max("reached")).first()[0]
        closed = F.coalesce(closes <= F.lit(latest), F.lit(False))
        self._write(open_hours.where(closed).select(
            hour_bucket(F.col("hour")).alias("hour_bucket"), "calls", "errors", (F.col("latency") / F.col("calls")).alias("avg_latency"),
            "total_tokens"), "hours", batch_id)
        self._write(open_hours.where(~closed), "open", batch_id)

    def _left_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        path = os.path.join(self.out, "open", f"batch={batch_id}")
        return spark.read.schema(OPEN_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], OPEN_SCHEMA)


def start_stream_hours(logs: DataFrame, out: str, checkpoint: str, grace: str = "1 hour", available_now: bool = True):
    """Start the job over a stream of stored logs in ``created_at`` order."""
    writer = logs.writeStream.foreachBatch(HoursSink(out, grace)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stored(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    path = os.path.join(out, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def published_hours(spark: SparkSession, out: str) -> DataFrame:
    """``hour_bucket``, ``calls``, ``errors``, ``avg_latency`` and ``total_tokens`` of every closed hour with calls."""
    return _stored(spark, out, "hours", HOURS_SCHEMA)


def logs_set_aside(spark: SparkSession, out: str) -> DataFrame:
    """Logs that no hour counts, with the ``reason``: late or unparseable."""
    return _stored(spark, out, "set_aside", SCHEMAS["inference_logs"] + ", reason STRING")
