"""Provider routing, request bodies and archived response parsing.

A conversation's provider name routes to the openai, anthropic or mock
client after lower-casing and stripping; the stored name is never changed,
so spellings that route alike still group apart in reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.routing import route
from parlance.operators.transcripts import context_windows
from parlance.operators.windows import DEFAULT_MAX_ROWS

# Fixed request settings: chat-completion temperature, messages-API token limit.
OPENAI_TEMPERATURE = 0.4
ANTHROPIC_MAX_TOKENS = 1024
# Route of a turn whose conversation does not exist.
NOT_FOUND = "not_found"


def route_provider(threads: DataFrame) -> DataFrame:
    """Per conversation: the stored provider and the client it routes to."""
    return threads.select("id", "provider", route(F.col("provider")).alias("route"))


def provider_spelling_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and stored provider spelling: its route, row count and
    whether the spelling is already the route's own name."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy("provider").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                "provider",
                route(F.col("provider")).alias("route"),
                "rows",
                F.coalesce(F.col("provider") == route(F.col("provider")), F.lit(False)).alias("canonical"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def openai_body(model: Column, context: Column) -> Column:
    return F.to_json(F.struct(
        model.alias("model"), context.alias("messages"), F.lit(OPENAI_TEMPERATURE).alias("temperature")
    ), {"ignoreNullFields": "false"})


def anthropic_body(model: Column, context: Column) -> Column:
    systems = F.filter(context, lambda t: t["role"] == "system")
    system = F.coalesce(F.try_element_at(systems, F.lit(-1))["content"], F.lit(""))
    others = F.filter(context, lambda t: ~(t["role"] == "system"))
    return F.to_json(F.struct(
        model.alias("model"), F.lit(ANTHROPIC_MAX_TOKENS).alias("max_tokens"),
        system.alias("system"), others.alias("messages"),
    ), {"ignoreNullFields": "false"})


def inference_contexts(messages: DataFrame, threads: DataFrame, n: int = 8,
                       max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per user turn: ``id``, ``conversation_id``, the thread's stored
    ``provider`` and ``model``, its ``route`` ('not_found' when the
    conversation does not exist) and the model ``context``."""
    ctx = context_windows(messages, n, max_rows=max_rows)
    t = threads.select(F.col("id").alias("conversation_id"), "provider", "model",
                       route(F.col("provider")).alias("_route"))
    joined = ctx.join(t, on="conversation_id", how="left")
    return joined.select(
        "id", "conversation_id", "provider", "model",
        F.coalesce(F.col("_route"), F.lit(NOT_FOUND)).alias("route"), "context",
    )


def prepare_provider_requests(messages: DataFrame, threads: DataFrame, n: int = 8,
                              max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per user turn: its route ('not_found' without a thread) and the
    request body for openai or anthropic (null for mock and not_found)."""
    ctx = inference_contexts(messages, threads, n, max_rows)
    r = F.col("route")
    body = (
        F.when(r == "openai", openai_body(F.col("model"), F.col("context")))
        .when(r == "anthropic", anthropic_body(F.col("model"), F.col("context")))
    )
    return ctx.select("id", "conversation_id", "route", body.alias("body"))


def requests_for(prepared: DataFrame, provider_route: str) -> DataFrame:
    return prepared.filter(F.col("route") == provider_route).select("id", "conversation_id", "body")


def _dedup_archive(responses: DataFrame) -> DataFrame:
    """Archived copies repeat a request_id with identical rows; keep one.
    The dedup shuffle also spreads the parsing that follows over all tasks."""
    return responses.dropDuplicates(["request_id"])


def _usage_text(obj: Column) -> tuple[Column, Column]:
    """(usage JSON text, usage acceptable): absent gives '{}', an object its
    JSON text, anything else is not acceptable."""
    usage = J.field(obj, "usage")
    ok = usage.isNull() | J.is_object(usage)
    text = F.when(usage.isNull(), F.lit("{}")).otherwise(F.to_json(usage))
    return text, ok


def _openai_parse(obj: Column) -> tuple[Column, Column, Column]:
    first = F.try_variant_get(obj, "$.choices[0]", "variant")
    choices_ok = F.coalesce(J.type_name(J.field(obj, "choices")).startswith("ARRAY"), F.lit(False))
    message = J.field(first, "message")
    content = J.field(message, "content")
    usage_text, usage_ok = _usage_text(obj)
    ok = obj.isNotNull() & choices_ok & first.isNotNull() & F.coalesce(J.is_object(message), F.lit(False)) \
        & content.isNotNull() & usage_ok
    ok = F.coalesce(ok, F.lit(False))
    text = F.when(J.is_json_null(content), F.lit("")).otherwise(F.try_variant_get(content, "$", "string"))
    return ok, F.when(ok, text), F.when(ok, usage_text)


def _anthropic_parse(obj: Column) -> tuple[Column, Column, Column]:
    content = J.field(obj, "content")
    blocks = F.try_variant_get(obj, "$.content", "array<variant>")
    content_ok = content.isNull() | J.type_name(content).startswith("ARRAY")
    blocks_ok = F.coalesce(F.forall(blocks, lambda b: J.is_object(b)), F.lit(True))
    text_blocks = F.filter(
        blocks, lambda b: F.coalesce(J.is_string(J.field(b, "type")) & (F.try_variant_get(b, "$.type", "string") == "text"), F.lit(False))
    )
    texts_ok = F.coalesce(F.forall(text_blocks, lambda b: J.field(b, "text").isNull() | J.is_string(J.field(b, "text"))), F.lit(True))
    joined = F.coalesce(
        F.array_join(F.transform(text_blocks, lambda b: F.coalesce(F.try_variant_get(b, "$.text", "string"), F.lit(""))), ""),
        F.lit(""),
    )
    usage_text, usage_ok = _usage_text(obj)
    ok = F.coalesce(obj.isNotNull() & content_ok & blocks_ok & texts_ok & usage_ok, F.lit(False))
    return ok, F.when(ok, joined), F.when(ok, usage_text)


def _parsed(responses: DataFrame, provider_route: str, parser) -> DataFrame:
    rows = _dedup_archive(responses).filter(route(F.col("provider")) == provider_route)
    rows = rows.select("request_id", J.json_object(F.col("body")).alias("_obj"))
    ok, text, usage = parser(F.col("_obj"))
    return rows.select("request_id", ok.alias("ok"), text.alias("text"), usage.alias("usage"))


def parse_openai_responses(responses: DataFrame) -> DataFrame:
    """Chat-completion bodies: the first choice's content ('' when null)
    and the usage; bodies without a first choice are not ok."""
    return _parsed(responses, "openai", _openai_parse)


def parse_anthropic_responses(responses: DataFrame) -> DataFrame:
    """Messages-API bodies: text blocks joined in order, other blocks
    skipped, and the usage."""
    return _parsed(responses, "anthropic", _anthropic_parse)


def normalise_archived_responses(responses: DataFrame) -> DataFrame:
    """One normalised result per archived request: route, ok, text and token
    counts read from the usage (provider usage names are not mapped)."""
    out = archived_results(responses).withColumn("_usage_obj", J.json_object(F.col("usage")))
    counts = J.usage_counts(F.col("_usage_obj"))
    return out.select(
        "request_id", "route", "ok", "text",
        *[F.when(F.col("ok"), c) for c in counts],
    ).toDF("request_id", "route", "ok", "text", *J.TOKEN_KEYS)


def archived_results(responses: DataFrame) -> DataFrame:
    """Per archived request: ``received_at``, ``route``, whether it holds a
    reply (``ok``), its ``text`` and its ``usage`` as JSON text."""
    rows = _dedup_archive(responses).select(
        "request_id", "received_at", route(F.col("provider")).alias("route"), J.json_object(F.col("body")).alias("_obj")
    )
    r = F.col("route")
    o_ok, o_text, o_usage = _openai_parse(F.col("_obj"))
    a_ok, a_text, a_usage = _anthropic_parse(F.col("_obj"))
    ok = F.when(r == "openai", o_ok).when(r == "anthropic", a_ok).otherwise(F.lit(False))
    text = F.when(r == "openai", o_text).when(r == "anthropic", a_text)
    usage = F.when(r == "openai", o_usage).when(r == "anthropic", a_usage)
    return rows.select("request_id", "received_at", "route", ok.alias("ok"), text.alias("text"), usage.alias("usage"))
