"""Integrity reports that the file-based tables do not enforce themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared constraints: table -> (columns that must not be null, columns that must be unique).
DECLARED_CONSTRAINTS: dict[str, tuple[list[str], list[str]]] = {
    "chat_threads": (
        ["id", "title", "provider", "model", "status", "summary", "created_at", "updated_at"],
        ["id"],
    ),
    "chat_messages": (
        ["id", "conversation_id", "role", "content", "created_at", "metadata_json"],
        ["id"],
    ),
    "inference_logs": (
        ["id", "conversation_id", "session_id", "provider", "model", "status", "latency_ms",
         "started_at", "finished_at", "raw_payload", "created_at"],
        ["id", "request_id"],
    ),
    "ingest_events": (
        ["id", "status", "created_at"],
        ["id"],
    ),
}


def constraint_violations(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, rule, violations) for one table.

    Nulls are counted in one aggregation that moves no rows. Each unique
    column is then grouped on its own, so only its values are shuffled. Rows
    whose value occurs more than once all count.
    """
    not_null, unique = DECLARED_CONSTRAINTS[name]
    totals = table.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null|{c}") for c in not_null])
    for c in unique:
        repeated = (
            table.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias(f"unique|{c}"))
        )
        totals = totals.crossJoin(repeated)
    pairs = [(c, "not_null", f"null|{c}") for c in not_null] + [(c, "unique", f"unique|{c}") for c in unique]
    stacked = ", ".join(f"'{c}', '{rule}', `{col}`" for c, rule, col in pairs)
    return totals.selectExpr(f"stack({len(pairs)}, {stacked}) AS (column_name, rule, violations)").select(
        F.lit(name).alias("table_name"), "column_name", "rule", F.col("violations").cast("long")
    )


def check_stored_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in DECLARED_CONSTRAINTS:
        part = constraint_violations(name, tables[name])
        out = part if out is None else out.unionByName(part)
    return out


def orphan_records(tables: dict[str, DataFrame], threads: DataFrame) -> DataFrame:
    """Rows per (table, conversation_id) naming no stored conversation.

    Each table is first reduced to one row per conversation id, so a busy
    conversation costs one row in the anti join.
    """
    ids = threads.select(F.col("id").alias("conversation_id")).filter(F.col("conversation_id").isNotNull())
    out = None
    for name, df in tables.items():
        per = df.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("rows"))
        part = per.join(ids, on="conversation_id", how="left_anti").select(
            F.lit(name).alias("table_name"), "conversation_id", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def telemetry_loss_report(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Per (call day, provider): calls, delivered to the stored logs, lost."""
    delivered_ids = logs.select("request_id").filter(F.col("request_id").isNotNull()).distinct() \
        .withColumn("_delivered", F.lit(True))
    return (
        calls.select("request_id", "provider", F.to_date("started_at").alias("day"))
        .join(delivered_ids, on="request_id", how="left")
        .groupBy("day", "provider")
        .agg(F.count(F.lit(1)).alias("calls"), F.count("_delivered").alias("delivered"))
        .withColumn("lost", F.col("calls") - F.col("delivered"))
        .select("day", "provider", "calls", "delivered", "lost")
    )


def ingest_backlog_by_hour(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Per hour: telemetry lines that arrived (by ``arrived_at``) and logs
    stored (by ``created_at``), to see ingest falling behind arrivals.
    Each side is reduced to one row per hour before the join."""
    from parlance.functions.text import hour_bucket

    arrived = lines.groupBy(hour_bucket(F.col("arrived_at")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("lines_arrived")
    )
    stored = logs.groupBy(hour_bucket(F.col("created_at")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("logs_stored")
    )
    return arrived.join(stored, on="hour_bucket", how="full_outer").select(
        "hour_bucket",
        F.coalesce(F.col("lines_arrived"), F.lit(0)).alias("lines_arrived"),
        F.coalesce(F.col("logs_stored"), F.lit(0)).alias("logs_stored"),
    )


# Reference SQL (DuckDB) over views named as the tables.
ORPHAN_RECORDS_SQL = """
SELECT 'chat_messages' AS table_name, conversation_id, count(*) AS rows FROM chat_messages
WHERE conversation_id IS NULL OR conversation_id NOT IN (SELECT id FROM chat_threads WHERE id IS NOT NULL)
GROUP BY conversation_id
UNION ALL
SELECT 'inference_logs', conversation_id, count(*) FROM inference_logs
WHERE conversation_id IS NULL OR conversation_id NOT IN (SELECT id FROM chat_threads WHERE id IS NOT NULL)
GROUP BY conversation_id
UNION ALL
SELECT 'model_calls', conversation_id, count(*) FROM model_calls
WHERE conversation_id IS NULL OR conversation_id NOT IN (SELECT id FROM chat_threads WHERE id IS NOT NULL)
GROUP BY conversation_id
"""

TELEMETRY_LOSS_REPORT_SQL = """
SELECT CAST(c.started_at AT TIME ZONE 'UTC' AS DATE) AS day, c.provider,
       count(*) AS calls,
       count(*) FILTER (WHERE d.request_id IS NOT NULL) AS delivered,
       count(*) FILTER (WHERE d.request_id IS NULL) AS lost
FROM model_calls c
LEFT JOIN (SELECT DISTINCT request_id FROM inference_logs WHERE request_id IS NOT NULL) d
  ON c.request_id = d.request_id
GROUP BY 1, 2
"""

INGEST_BACKLOG_BY_HOUR_SQL = """
WITH a AS (SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour_bucket, count(*) AS n
           FROM telemetry_payloads GROUP BY 1),
     s AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour_bucket, count(*) AS n
           FROM inference_logs GROUP BY 1)
SELECT coalesce(a.hour_bucket, s.hour_bucket) AS hour_bucket,
       coalesce(a.n, 0) AS lines_arrived, coalesce(s.n, 0) AS logs_stored
FROM a FULL OUTER JOIN s ON a.hour_bucket = s.hour_bucket
"""
