"""How the model service behaved: request traces, spend, outages and load.

Providers are few and requests many, so nothing here keeps a provider's rows
together: runs and running totals are computed in blocks of rows or minutes
and joined by one small summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.routing import route
from parlance.operators.ingest import parse_payloads, valid_lines
from parlance.operators.parallel import spread
from parlance.operators.windows import DEFAULT_MAX_ROWS, hot_keys, last_before, split_hot_keys

# The stages of a request in the order it passes them.
STAGES = ["called_at", "responded_at", "arrived_at", "logged_at", "audited_at", "replied_at"]


def reply_request_ids(messages: DataFrame) -> DataFrame:
    """``messages`` plus ``request_id``: the text under that key of a turn's
    metadata object, null when it is absent or not text."""
    value = J.field(F.col("_meta"), "request_id")
    parsed = spread(messages).withColumn("_meta", J.json_object(F.col("metadata_json")))
    return parsed.withColumn("request_id", F.when(J.is_string(value), F.try_variant_get(value, "$", "string"))).drop("_meta")


def trace_requests(calls: DataFrame, responses: DataFrame, payloads: DataFrame, logs: DataFrame,
                   audit: DataFrame, messages: DataFrame) -> DataFrame:
    """Per request id found in any stage: the earliest time of each stage,
    null where the id never got there. Rows without an id are left out, and
    so are telemetry lines that do not validate.

    All stages are stacked and grouped once, so a request that was sent many
    times collapses before the shuffle.
    """
    arrived = valid_lines(parse_payloads(payloads).select("request_id", "arrived_at", "valid"))
    replies = reply_request_ids(messages.filter(F.col("role") == "assistant"))
    places = [(calls, "started_at"), (responses, "received_at"), (arrived, "arrived_at"), (logs, "created_at"),
              (audit, "created_at"), (replies, "created_at")]
    stacked = None
    for stage, (rows, time) in zip(STAGES, places):
        part = rows.select("request_id", F.lit(stage).alias("_stage"), F.col(time).alias("_time"))
        stacked = part if stacked is None else stacked.unionByName(part)
    earliest = stacked.groupBy("request_id").agg(*[F.min(F.when(F.col("_stage") == s, F.col("_time"))).alias(s) for s in STAGES])
    return earliest.filter(F.col("request_id").isNotNull())


def conversation_cost_by_day(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Per conversation and UTC day: assistant turns, their stored token
    totals, and input and output tokens from the usage their provider sent,
    under either of the two names in use for each. Conversations missing
    from ``threads`` keep their row with a null provider."""
    replies = spread(messages.filter(F.col("role") == "assistant")).select(
        "conversation_id", F.to_date("created_at").alias("day"), "token_count",
        J.field(J.json_object(F.col("metadata_json")), "usage").alias("_usage"))

    def tokens(*names: str):
        counts = [J.whole_number(J.field(F.col("_usage"), name)) for name in names]
        return F.when(J.is_object(F.col("_usage")), F.coalesce(*counts))

    counted = replies.select("conversation_id", "day", "token_count",
                             tokens("prompt_tokens", "input_tokens").alias("_in"), tokens("completion_tokens", "output_tokens").alias("_out"))
    per_day = counted.groupBy("conversation_id", "day").agg(
        F.count(F.lit(1)).alias("replies"),
        F.coalesce(F.sum("token_count"), F.lit(0)).cast("long").alias("total_tokens"),
        F.count(F.when(F.col("token_count").isNull(), 1)).alias("replies_without_total"),
        F.coalesce(F.sum("_in"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("long").alias("output_tokens"),
    )
    providers = threads.select(F.col("id").alias("conversation_id"), "provider")
    return per_day.join(providers, on="conversation_id", how="left").select(
        "conversation_id", "day", "provider", "replies", "total_tokens", "replies_without_total", "input_tokens", "output_tokens")


def provider_failure_runs(logs: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Every unbroken run of failed calls per provider route, with the first
    success after it; statuses other than success and error are passed over.

    A run is named by the success before it. The success that ends the run
    has the same one before it, so one grouping yields run and recovery.
    """
    calls = logs.filter(F.col("status").isin("success", "error")).select(
        route(F.col("provider")).alias("provider"), "id", "created_at", (F.col("status") == "error").alias("_failed"))
    hot = hot_keys(calls, "provider", "id", max_rows)
    blocks = split_hot_keys(calls, "provider", "id", 0, max_rows, hot)
    marked = last_before(blocks, "provider", "id", {"_success_before": F.when(~F.col("_failed"), F.col("id"))}, hot is not None)
    failed = F.col("_failed")
    runs = marked.groupBy("provider", "_success_before").agg(
        F.min(F.when(failed, F.struct("id", "created_at"))).alias("_first"),
        F.max(F.when(failed, F.col("id"))).alias("last_log_id"),
        F.count(F.when(failed, 1)).alias("errors"),
        F.min(F.when(~failed, F.col("created_at"))).alias("recovered_at"),
    )
    return runs.filter(F.col("errors") > 0).select(
        "provider", F.col("_first.id").alias("first_log_id"), "last_log_id", "errors",
        F.col("_first.created_at").alias("failed_at"), "recovered_at")


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per provider route and UTC day: calls started, the most calls running
    at the moment one of them started, and the earliest such moment.

    A call runs from its start until just before its finish, and at its start
    in any case. Starts and finishes are first summed per moment. The calls
    running when a minute begins come from one row per provider and minute,
    so a task only ever adds up the moments of one minute.
    """
    timed = calls.filter(F.col("started_at").isNotNull()).select(
        route(F.col("provider")).alias("provider"), "started_at", "finished_at",
        F.coalesce(F.col("finished_at") <= F.col("started_at"), F.lit(False)).alias("_instant"))
    starts = timed.select("provider", F.col("started_at").alias("at"), F.lit(1).alias("_started"),
                          F.when(F.col("_instant"), 0).otherwise(1).alias("_change"))
    ends = timed.filter(~F.col("_instant") & F.col("finished_at").isNotNull()).select(
        "provider", F.col("finished_at").alias("at"), F.lit(0).alias("_started"), F.lit(-1).alias("_change"))
    moments = starts.unionByName(ends).groupBy("provider", F.date_trunc("minute", "at").alias("_minute"), "at").agg(
        F.sum("_started").alias("_started"), F.sum("_change").alias("_change"),
        F.count(F.when((F.col("_started") == 1) & (F.col("_change") == 0), 1)).alias("_instant"))
    earlier = Window.partitionBy("provider").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("provider", "_minute").agg(F.sum("_change").alias("_sum")).select(
        "provider", "_minute", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("provider", "_minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("_sum", F.sum("_change").over(so_far)).join(before, on=["provider", "_minute"]).filter(
        F.col("_started") > 0).withColumn("_running", F.col("_before") + F.col("_sum") + F.col("_instant"))
    return running.groupBy("provider", F.to_date("at").alias("day")).agg(
        F.sum("_started").alias("calls"), F.min(F.struct(-F.col("_running"), "at")).alias("_peak")
    ).select("provider", "day", "calls", (-F.col("_peak.col1")).alias("peak"), F.col("_peak.at").alias("peak_at"))


# Reference SQL (DuckDB) over a view named inference_logs.
PROVIDER_FAILURE_RUNS_SQL = """
WITH calls AS (
  SELECT id, created_at, status = 'error' AS failed,
         CASE WHEN regexp_replace(lower(provider), '^\\s+|\\s+$', '', 'g') IN ('openai', 'anthropic')
              THEN regexp_replace(lower(provider), '^\\s+|\\s+$', '', 'g') ELSE 'mock' END AS provider
  FROM inference_logs WHERE status IN ('success', 'error')),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY provider ORDER BY id) AS successes,
         lead(created_at) OVER (PARTITION BY provider ORDER BY id) AS next_at
  FROM calls)
SELECT provider, min(id) AS first_log_id, max(id) AS last_log_id, count(*) AS errors,
       arg_min(created_at, id) AS failed_at,
       max(CASE WHEN id = last_id THEN next_at END) AS recovered_at
FROM (SELECT *, max(id) OVER (PARTITION BY provider, successes) AS last_id FROM numbered WHERE failed)
GROUP BY provider, successes
"""

# Reference SQL (DuckDB) over a view named model_calls.
PEAK_CONCURRENT_CALLS_SQL = """
WITH calls AS (
  SELECT started_at, finished_at,
         CASE WHEN regexp_replace(lower(provider), '^\\s+|\\s+$', '', 'g') IN ('openai', 'anthropic')
              THEN regexp_replace(lower(provider), '^\\s+|\\s+$', '', 'g') ELSE 'mock' END AS provider
  FROM model_calls),
moments AS (SELECT provider, started_at AS moment, count(*) AS started FROM calls GROUP BY 1, 2),
running AS (
  SELECT m.provider, m.moment, any_value(m.started) AS started, count(*) AS running
  FROM moments m JOIN calls c ON c.provider = m.provider AND c.started_at <= m.moment
    AND (c.finished_at > m.moment OR c.started_at = m.moment)
  GROUP BY 1, 2)
SELECT provider, CAST(moment AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(started) AS BIGINT) AS calls, max(running) AS peak,
       arg_min(moment, (-running, moment)) AS peak_at
FROM running GROUP BY 1, 2
"""
