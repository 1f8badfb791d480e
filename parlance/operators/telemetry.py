"""Telemetry payloads built from model-call results, and redaction jobs.

A payload carries 17 fields. Previews are redacted first and then cut to
180 code points, so a marker may be cut but no unredacted text from beyond
the cut can appear. The error message is redacted and never cut. Times are
ISO-8601 text in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.redaction import RULE_NAMES, matches_rule, preview, redact, redaction_stages
from parlance.functions.text import iso_utc
from parlance.operators.parallel import spread

# Code points kept of each redacted preview.
PREVIEW_CHARS = 180

PAYLOAD_FIELDS = [
    "request_id", "conversation_id", "session_id", "provider", "model", "status", "latency_ms",
    "prompt_tokens", "completion_tokens", "total_tokens", "input_preview", "output_preview",
    "error_message", "error_type", "started_at", "finished_at", "raw_payload",
]

_JSON_OPTS = {"ignoreNullFields": "false"}


def _is_success() -> Column:
    return F.coalesce(F.col("status") == F.lit("success"), F.lit(False))


def _raw_payload(status: Column, usage: Column) -> Column:
    return F.struct(
        F.col("provider").alias("provider"),
        F.col("model").alias("model"),
        status.alias("status"),
        F.col("latency_ms").alias("latency_ms"),
        usage.alias("usage"),
    )


def _payload(calls: DataFrame, success: bool, n: int) -> DataFrame:
    """Payload columns for successful (``success``) or failed calls;
    ``raw_payload`` is kept as a struct holding the usage variant."""
    calls = spread(calls)
    if success:
        calls = calls.withColumn("_usage_obj", J.json_object(F.col("usage")))
        usage = F.coalesce(F.col("_usage_obj"), F.parse_json(F.lit("{}")))
        tokens = J.usage_counts(F.col("_usage_obj"))
        status = F.col("status")
        output = preview(F.col("output_text"), n)
    else:
        usage = F.parse_json(F.lit("{}"))
        tokens = [F.lit(None).cast("long").alias(k) for k in J.TOKEN_KEYS]
        status = F.lit("error")
        output = F.lit("")
    return calls.select(
        "request_id",
        "conversation_id",
        F.col("conversation_id").alias("session_id"),
        "provider",
        "model",
        status.alias("status"),
        "latency_ms",
        *tokens,
        preview(F.col("input_text"), n).alias("input_preview"),
        output.alias("output_preview"),
        redact(F.nullif(F.col("error_message"), F.lit(""))).alias("error_message"),
        "error_type",
        iso_utc(F.col("started_at")).alias("started_at"),
        iso_utc(F.col("finished_at")).alias("finished_at"),
        _raw_payload(status, usage).alias("raw_payload"),
    )


def _with_raw_text(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("raw_payload", F.to_json(F.col("raw_payload"), _JSON_OPTS))


def build_telemetry(calls: DataFrame, n: int = PREVIEW_CHARS) -> DataFrame:
    """One payload per successful call, ``raw_payload`` as JSON text."""
    return _with_raw_text(_payload(calls.filter(_is_success()), True, n))


def error_telemetry(calls: DataFrame, n: int = PREVIEW_CHARS) -> DataFrame:
    """One error payload per failed call: status 'error', empty output
    preview, no token counts and a redacted, uncut error message."""
    return _with_raw_text(_payload(calls.filter(~_is_success()), False, n))


def call_telemetry_lines(calls: DataFrame, n: int = PREVIEW_CHARS) -> DataFrame:
    """``request_id`` and one JSON line per call, success or failure, with
    ``raw_payload`` nested as an object."""
    payloads = _payload(calls.filter(_is_success()), True, n).unionByName(
        _payload(calls.filter(~_is_success()), False, n)
    )
    return payloads.select("request_id", F.to_json(F.struct(*PAYLOAD_FIELDS), _JSON_OPTS).alias("line"))


def extract_usage(calls: DataFrame) -> DataFrame:
    """Token counts read from each call's usage JSON, unmapped."""
    parsed = calls.select("request_id", J.json_object(F.col("usage")).alias("_usage_obj"))
    return parsed.select("request_id", *J.usage_counts(F.col("_usage_obj")))


def redact_pii(calls: DataFrame) -> DataFrame:
    """Input, output and error texts fully redacted; null stays null."""
    return spread(calls).select(
        "request_id",
        *[redact(F.col(c)).alias(c) for c in ("input_text", "output_text", "error_message")],
    )


def redacted_previews(calls: DataFrame, n: int = PREVIEW_CHARS) -> DataFrame:
    """The first ``n`` code points of the redacted input and output texts."""
    return spread(calls).select(
        "request_id",
        preview(F.col("input_text"), n).alias("input_preview"),
        preview(F.col("output_text"), n).alias("output_preview"),
    )


def redact_documents(documents: DataFrame) -> DataFrame:
    """Each document redacted in full, with the number of replacements the
    five rules made (each counted on the text the earlier rules left)."""
    stages = redaction_stages(F.col("text"))
    count = F.lit(0).cast("long")
    for _, _, c in stages:
        count = count + F.coalesce(c, F.lit(0)).cast("long")
    return spread(documents).select("doc_id", redact(F.col("text")).alias("text_redacted"), count.alias("redactions"))


def pii_exposure_audit(logs: DataFrame) -> DataFrame:
    """Stored previews and error messages that still match a redaction rule,
    each rule tested on its own: one row per (column, rule)."""
    columns = ["input_preview", "output_preview", "error_message"]
    aggs = [
        F.count(F.when(matches_rule(rule, F.col(c)), 1)).alias(f"{c}|{rule}")
        for c in columns
        for rule in RULE_NAMES
    ]
    wide = spread(logs).agg(*aggs)
    pairs = ", ".join(f"'{c}', '{rule}', `{c}|{rule}`" for c in columns for rule in RULE_NAMES)
    return wide.selectExpr(f"stack({len(columns) * len(RULE_NAMES)}, {pairs}) AS (column_name, rule, rows_matched)")


def provider_error_messages(calls: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent redacted error messages per stored provider
    name and error type among failed calls, ties by message.

    Messages are redacted before grouping so that calls failing for the
    same reason group together whatever personal data they carried.
    """
    from pyspark.sql import Window

    failed = spread(calls).filter(~_is_success())
    per = failed.groupBy(
        "provider", "error_type", redact(F.nullif(F.col("error_message"), F.lit(""))).alias("error_message")
    ).agg(F.count(F.lit(1)).alias("calls"), F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"))
    w = Window.partitionBy("provider", "error_type").orderBy(F.col("calls").desc(), F.col("error_message").asc_nulls_first())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "provider", "error_type", "rank", "error_message", "calls", "first_at", "last_at"
    )
