"""The dashboard kept current over a stream of stored logs.

One stateful aggregation by (provider, ingest hour) keeps counts, latency
sums, successes, errors and tokens; its state is checkpointed, so a restart
resumes without counting a row twice. In update mode each micro-batch emits
only the cells it changed, so the stored output grows with activity, not
with the number of batches. Totals, provider rows and hour rows
are additive roll-ups of those cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions.text import hour_bucket

CELL_SCHEMA = (
    "provider STRING, hour_bucket STRING, count BIGINT, successes BIGINT, errors BIGINT, "
    "latency_sum BIGINT, latency_count BIGINT, total_tokens BIGINT"
)


def dashboard_cells(logs: DataFrame) -> DataFrame:
    """Additive dashboard counters per (provider, ingest hour); works on a
    batch or a streaming DataFrame."""
    return logs.groupBy("provider", hour_bucket(F.col("created_at")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count(F.when(F.col("status") == "success", 1)).alias("successes"),
        F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        F.sum("latency_ms").cast("long").alias("latency_sum"),
        F.count("latency_ms").alias("latency_count"),
        F.sum(F.coalesce(F.col("total_tokens"), F.lit(0))).cast("long").alias("total_tokens"),
    )


def sections(cells: DataFrame) -> DataFrame:
    """Long-form dashboard from the cells: section 'totals' (group_key null),
    'provider' and 'hour'. A section with no rows has no 'totals' values
    beyond a zero count."""

    def roll(section: str, key):
        grouped = cells.groupBy(key.alias("group_key")) if key is not None else cells.groupBy(F.lit(None).cast("string").alias("group_key"))
        return grouped.agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
            F.sum("successes").cast("long").alias("successes"),
            F.sum("errors").cast("long").alias("errors"),
            (F.sum("latency_sum") / F.sum("latency_count")).alias("avg_latency"),
            F.sum("total_tokens").cast("long").alias("total_tokens"),
        ).select(F.lit(section).alias("section"), "*")

    totals = cells.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
        F.sum("successes").cast("long").alias("successes"),
        F.sum("errors").cast("long").alias("errors"),
        (F.sum("latency_sum") / F.sum("latency_count")).alias("avg_latency"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
    ).select(F.lit("totals").alias("section"), F.lit(None).cast("string").alias("group_key"), "*")
    return totals.unionByName(roll("provider", F.col("provider"))).unionByName(roll("hour", F.col("hour_bucket")))


class CellsSink:
    """``foreachBatch`` target for the update-mode cells: each micro-batch
    writes the cells it changed to its own ``batch=<id>`` folder; the newest
    version of every cell is the current dashboard (``latest_cells``)."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from parlance.sources.tables import path_exists

        folder = f"{self.out}/batch={batch_id}"
        if path_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            return
        batch.write.mode("overwrite").parquet(folder)


def latest_cells(spark, out: str) -> DataFrame:
    """The newest version of every cell the stream wrote (empty before its
    first batch)."""
    from parlance.sources.tables import path_exists

    if not path_exists(spark, out):
        return spark.createDataFrame([], CELL_SCHEMA)
    cells = spark.read.schema(CELL_SCHEMA + ", batch BIGINT").parquet(out)
    values = [c for c in cells.columns if c not in ("provider", "hour_bucket", "batch")]
    newest = cells.groupBy("provider", "hour_bucket").agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select("provider", "hour_bucket", *[F.col(f"_v.{c}").alias(c) for c in values])


def start_stream_dashboard(logs_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    writer = dashboard_cells(logs_stream).writeStream.outputMode("update").foreachBatch(CellsSink(out)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
