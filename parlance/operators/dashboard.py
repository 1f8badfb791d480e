"""Dashboard reports over stored call logs (``inference_logs``).

Provider names and statuses are grouped exactly as stored: ``OpenAI`` and
``openai`` are separate rows, and only ``success`` and ``error`` (exact case)
count as successes and errors. Hours are ingest hours (``created_at`` in
UTC), not client call times. Every report is a single aggregation with
map-side partial aggregation, so a hot provider or hour costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.text import hour_bucket

# Number of newest logs the dashboard table shows.
RECENT_LOGS = 10
RECENT_COLUMNS = ["request_id", "conversation_id", "provider", "model", "status", "latency_ms", "created_at"]


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def _flag_sum(cond: Column) -> Column:
    """Count of rows meeting ``cond``; null (not 0) over no rows, like SQL SUM."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _totals_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_logs"),
        _flag_sum(_is("success")).alias("successes"),
        _flag_sum(_is("error")).alias("errors"),
        F.avg("latency_ms").alias("avg_latency"),
        F.sum(F.coalesce(F.col("total_tokens"), F.lit(0))).cast("long").alias("total_tokens"),
    ]


def dashboard_totals(logs: DataFrame) -> DataFrame:
    """One row: total_logs, successes, errors, avg_latency, total_tokens.

    On no rows the count is 0 and the rest are null.
    """
    return logs.agg(*_totals_aggs())


def summary_cards(logs: DataFrame) -> DataFrame:
    """The four dashboard cards with missing values shown as 0; the mean
    latency is rounded half up (``floor(x + 0.5)``)."""
    t = dashboard_totals(logs)
    return t.select(
        F.col("total_logs").alias("logs"),
        F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.coalesce(F.floor(F.col("avg_latency") + F.lit(0.5)), F.lit(0)).cast("long").alias("mean_latency"),
    )


def provider_mix(logs: DataFrame) -> DataFrame:
    """Calls and mean latency per stored provider name, ``rank`` 1 the
    busiest, ties by provider. The ranking window runs over the aggregated
    rows, one per distinct provider name."""
    agg = logs.groupBy("provider").agg(F.count(F.lit(1)).alias("count"), F.avg("latency_ms").alias("avg_latency"))
    order = Window.orderBy(F.col("count").desc(), F.col("provider").asc_nulls_first())
    return agg.withColumn("rank", F.row_number().over(order))


def hourly_throughput(logs: DataFrame) -> DataFrame:
    """Log count and mean latency per ingest hour that has logs."""
    return (
        logs.groupBy(hour_bucket(F.col("created_at")).alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("count"), F.avg("latency_ms").alias("avg_latency"))
    )


def recent_logs(logs: DataFrame, k: int = RECENT_LOGS) -> DataFrame:
    """The ``k`` logs with the largest id, ``rank`` 1 the newest.

    Plans as a per-partition top-k merged on one task, never a full sort.
    """
    top = logs.select("id", *RECENT_COLUMNS).orderBy(F.col("id").desc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("id").desc())))
    return ranked.select("rank", *RECENT_COLUMNS)


def dashboard_summary(logs: DataFrame, k: int = RECENT_LOGS) -> DataFrame:
    """The whole dashboard as one row: totals, provider mix, hourly points
    and the ``k`` most recent logs.

    The logs are read once and summed per provider and hour; totals, mix and
    hourly points all add up those few cells. The recent logs are a top-k
    over the same table.
    """
    cells = logs.groupBy("provider", hour_bucket(F.col("created_at")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("logs"), F.sum("latency_ms").alias("latency"), F.count("latency_ms").alias("timed"),
        _flag_sum(_is("success")).alias("successes"), _flag_sum(_is("error")).alias("errors"),
        F.sum(F.coalesce(F.col("total_tokens"), F.lit(0))).alias("tokens"),
    )
    count, mean = F.sum("logs").alias("count"), F.try_divide(F.sum("latency"), F.sum("timed")).alias("avg_latency")
    rolled = cells.cube("provider", "hour_bucket").agg(
        F.grouping_id().alias("gid"), count, mean,
        *[F.sum(c).cast("long").alias(c) for c in ("successes", "errors", "tokens")],
    )
    # grouping_id bits: provider rolled up = 2, hour rolled up = 1.
    by_provider, by_hour, everything = F.col("gid") == 1, F.col("gid") == 2, F.col("gid") == 3

    def total(name: str) -> Column:
        return F.max(F.when(everything, F.col(name)))

    totals = F.struct(
        F.coalesce(total("count"), F.lit(0)).cast("long").alias("total_logs"), total("successes").alias("successes"),
        total("errors").alias("errors"), total("avg_latency").alias("avg_latency"), total("tokens").alias("total_tokens"),
    )
    providers = F.transform(
        F.array_sort(F.collect_list(F.when(by_provider, F.struct(
            (-F.col("count")).alias("k1"), F.col("provider").alias("k2"), F.struct("provider", "count", "avg_latency").alias("v"),
        )))),
        lambda x: x["v"],
    )
    points = F.array_sort(F.collect_list(F.when(by_hour, F.struct("hour_bucket", "count", "avg_latency"))))
    summary = rolled.agg(totals.alias("totals"), providers.alias("by_provider"), points.alias("latency_points"))
    recent = logs.select("id", *RECENT_COLUMNS).orderBy(F.col("id").desc()).limit(k).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("id")).alias("k"), F.struct(*RECENT_COLUMNS).alias("v")))),
            lambda x: x["v"],
        ).alias("recent_logs")
    )
    return summary.crossJoin(recent)


def error_breakdown(logs: DataFrame) -> DataFrame:
    """Non-success calls per (provider, status, error_type), nulls grouped."""
    return (
        logs.filter(~F.coalesce(_is("success"), F.lit(False)))
        .groupBy("provider", "status", "error_type")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg("latency_ms").alias("avg_latency"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def error_rate_by_hour(logs: DataFrame) -> DataFrame:
    """Calls, errors, non-successes and error rate per (ingest hour, provider)."""
    return (
        logs.groupBy(hour_bucket(F.col("created_at")).alias("hour_bucket"), "provider")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(_is("error"), 1)).alias("errors"),
            F.count(F.when(~F.coalesce(_is("success"), F.lit(False)), 1)).alias("non_success"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("calls"))
    )


def latency_percentiles_by_provider(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per stored provider name.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (rank
    error at most 1/accuracy of the group size), so the work is one partial
    aggregation however the rows are spread.
    """
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return logs.groupBy("provider").agg(F.count(F.lit(1)).alias("calls"), pct.alias("_p")).select(
        "provider",
        "calls",
        F.col("_p")[0].cast("long").alias("p50_latency"),
        F.col("_p")[1].cast("long").alias("p95_latency"),
        F.col("_p")[2].cast("long").alias("p99_latency"),
    )


def distinct_conversations_by_hour(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact log count and a HyperLogLog++ estimate of distinct conversations
    per ingest hour (relative standard deviation ``rsd``)."""
    return logs.groupBy(hour_bucket(F.col("created_at")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.approx_count_distinct("conversation_id", rsd).alias("conversations"),
    )


def token_usage_by_model_day(logs: DataFrame) -> DataFrame:
    """Daily token sums per (provider, model) and the calls without usage."""
    return logs.groupBy(F.to_date("created_at").alias("day"), "provider", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ("prompt_tokens", "completion_tokens", "total_tokens")],
        F.count(F.when(F.col("total_tokens").isNull(), 1)).alias("calls_without_usage"),
    )


def top_conversations_by_tokens(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` conversations with the most tokens, ties by id (null first)."""
    per = logs.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce(F.col("total_tokens"), F.lit(0))).cast("long").alias("total_tokens"),
        F.count(F.when(_is("error"), 1)).alias("errors"),
    )
    order = [F.col("total_tokens").desc(), F.col("conversation_id").asc_nulls_first()]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "conversation_id", "calls", "total_tokens", "errors"
    )


def slowest_calls(logs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` slowest calls per provider name, ties by id.

    The rank filter plans as a window group limit, applied before the shuffle
    as well, so a busy provider ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy("provider").orderBy(F.col("latency_ms").desc(), F.col("id").asc())
    return (
        logs.select("provider", "id", "request_id", "latency_ms", "status", "created_at")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("provider", "rank", "request_id", "latency_ms", "status", "created_at")
    )


def ingest_lag_by_hour(logs: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Lag between a call's client finish time and its ingest time, per
    ingest hour; unparseable client times are counted, not guessed."""
    from parlance.functions.text import parse_iso

    finished = parse_iso(F.col("finished_at"))
    lag = (F.unix_micros("created_at") - F.unix_micros(finished)) / F.lit(1_000_000.0)
    return (
        logs.select(hour_bucket(F.col("created_at")).alias("hour_bucket"), lag.alias("_lag"), finished.isNull().alias("_bad"))
        .groupBy("hour_bucket")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.count(F.when(F.col("_bad"), 1)).alias("unparseable"),
            F.avg("_lag").alias("mean_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("_lag") > late_seconds, 1)).alias("late_logs"),
        )
    )


def latency_percentiles_by_model_day(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per ingest day, provider and
    model as stored, with exact call counts, to follow tail latency over
    time. Same sketch as ``latency_percentiles_by_provider``."""
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return logs.groupBy(F.to_date("created_at").alias("day"), "provider", "model").agg(
        F.count(F.lit(1)).alias("calls"), pct.alias("_p")
    ).select(
        "day", "provider", "model", "calls",
        F.col("_p")[0].cast("long").alias("p50_latency"),
        F.col("_p")[1].cast("long").alias("p95_latency"),
        F.col("_p")[2].cast("long").alias("p99_latency"),
    )


def session_mismatch_report(logs: DataFrame) -> DataFrame:
    """Stored logs whose session id differs from their conversation id (the
    client sends the conversation id as the session), grouped by provider
    and ingest day, with an example request id per group."""
    odd = ~F.coalesce(F.col("session_id") == F.col("conversation_id"), F.lit(False))
    return logs.filter(odd).groupBy(F.to_date("created_at").alias("day"), "provider").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.min("request_id").alias("example_request_id"),
    )


# Reference SQL (DuckDB) for the reports above, over a view named inference_logs.
PROVIDER_MIX_SQL = """
SELECT provider, count(*) AS count, avg(latency_ms) AS avg_latency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, provider ASC NULLS FIRST) AS INTEGER) AS rank
FROM inference_logs
GROUP BY provider
"""

HOURLY_THROUGHPUT_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour_bucket,
       count(*) AS count, avg(latency_ms) AS avg_latency
FROM inference_logs
GROUP BY 1
"""

SUMMARY_CARDS_SQL = """
SELECT count(*) AS logs,
       coalesce(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END), 0) AS successes,
       coalesce(sum(CASE WHEN status = 'error' THEN 1 ELSE 0 END), 0) AS errors,
       CAST(coalesce(floor(avg(latency_ms) + 0.5), 0) AS BIGINT) AS mean_latency
FROM inference_logs
"""

RECENT_LOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank,
       request_id, conversation_id, provider, model, status, latency_ms, created_at
FROM inference_logs
ORDER BY id DESC
LIMIT 10
"""

ERROR_RATE_BY_HOUR_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour_bucket, provider,
       count(*) AS calls,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS non_success,
       (count(*) FILTER (WHERE status = 'error'))::DOUBLE / count(*) AS error_rate
FROM inference_logs
GROUP BY 1, 2
"""

TOKEN_USAGE_BY_MODEL_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, provider, model,
       count(*) AS calls,
       CAST(sum(coalesce(prompt_tokens, 0)) AS BIGINT) AS prompt_tokens,
       CAST(sum(coalesce(completion_tokens, 0)) AS BIGINT) AS completion_tokens,
       CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS total_tokens,
       count(*) FILTER (WHERE total_tokens IS NULL) AS calls_without_usage
FROM inference_logs
GROUP BY 1, 2, 3
"""

TOP_CONVERSATIONS_BY_TOKENS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_tokens DESC, conversation_id ASC NULLS FIRST) AS INTEGER) AS rank,
       conversation_id, calls, total_tokens, errors
FROM (
  SELECT conversation_id, count(*) AS calls,
         CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS total_tokens,
         count(*) FILTER (WHERE status = 'error') AS errors
  FROM inference_logs GROUP BY conversation_id
)
ORDER BY rank
LIMIT 20
"""

ERROR_BREAKDOWN_SQL = """
SELECT provider, status, error_type, count(*) AS calls, avg(latency_ms) AS avg_latency,
       max(created_at) AS last_created_at
FROM inference_logs
WHERE status IS DISTINCT FROM 'success'
GROUP BY 1, 2, 3
"""

SLOWEST_CALLS_SQL = """
SELECT provider, CAST(rank AS INTEGER) AS rank, request_id, latency_ms, status, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY provider ORDER BY latency_ms DESC, id ASC) AS rank
  FROM inference_logs)
WHERE rank <= 5
"""
