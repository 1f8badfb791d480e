"""Whose data the stored tables hold: conversations by person, whole
conversations to hand over, and every row to delete with a conversation."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.redaction import JAVA_RULES, redact, redaction_stages
from parlance.operators.components import connected
from parlance.operators.conversations import CANCELLED
from parlance.operators.parallel import spread
from parlance.session import materialize

KEY = "conversation_id"

# The redaction rules whose matches name a person.
CONTACT_RULES = ("email", "phone", "ssn")

# How rows of each table belong to a conversation: by a column of their own, or
# by the request id of a row in another table that does.
OWN_COLUMN = {"chat_threads": "id", "chat_messages": KEY, "inference_logs": KEY, "model_calls": KEY, "conversation_events": KEY}
BY_REQUEST = {"ingest_events": "inference_logs", "provider_responses": "model_calls"}
IN_BODY = "telemetry_payloads"
HOLDS_CONVERSATIONS = (*OWN_COLUMN, *BY_REQUEST, IN_BODY)


def _ascii_digits(text: Column) -> Column:
    """Decimal digits of every script as 0 to 9, everything else removed."""
    digits = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    plain = F.translate(text, "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits))
    return F.regexp_replace(F.when(text.rlike(r"[^\x00-\x7f]"), plain).otherwise(text), "[^0-9]", "")


def contact_details(messages: DataFrame) -> DataFrame:
    """Distinct (conversation_id, rule, value) of the emails, phone numbers and
    social security numbers in message texts, as redaction finds them. Emails
    compare in lower case, numbers by their digits."""
    patterns = {name: pattern for name, pattern, _ in JAVA_RULES}

    def matches(name: str, text: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(patterns[name]), F.lit(0)), lambda v: F.struct(F.lit(name).alias("rule"), v.alias("value")))

    found = [matches(name, text) for name, text, _ in redaction_stages(F.col("content")) if name in CONTACT_RULES]
    pieces = spread(messages.select(KEY, "content")).select(KEY, F.inline(F.concat(*found)))
    value = F.when(F.col("rule") == "email", F.lower("value")).otherwise(_ascii_digits(F.col("value")))
    return pieces.select(KEY, "rule", value.alias("value")).distinct()


def conversations_by_person(messages: DataFrame) -> DataFrame:
    """Conversations that share a contact detail, directly or through others,
    belong to one person, named by the smallest conversation id among them.

    Each detail links its conversations to the smallest of them, so one that a
    third of all conversations mention adds one link each, not one per pair.
    """
    details = materialize(contact_details(messages))
    smallest = details.groupBy("rule", "value").agg(F.min(KEY).alias("b"))
    people = connected(details.join(smallest, on=["rule", "value"]).select(F.col(KEY).alias("a"), "b"))
    counts = details.groupBy(KEY).agg(F.count(F.lit(1)).alias("identifiers"))
    return counts.join(people.toDF(KEY, "person_id"), on=KEY).select(KEY, "person_id", "identifiers")


def export_conversations(threads: DataFrame, messages: DataFrame) -> DataFrame:
    """One document per conversation with all its turns in order, redacted.

    Turns of a conversation that ``threads`` lacks are exported too, with null
    thread columns. A document is one row, so it must fit in memory.
    """
    turn = F.struct("id", "role", redact(F.col("content")).alias("content"), "created_at", "provider", "model")
    turns = spread(messages).select(KEY, turn.alias("turn")).groupBy(KEY).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    parts = ["role", "content", "created_at", "provider", "model"]
    listed = F.transform("turns", lambda t: F.struct(*[t[c].alias(c) for c in parts]))
    empty = F.array().cast("array<struct<role:string,content:string,created_at:timestamp,provider:string,model:string>>")
    redacted = threads.withColumnRenamed("id", KEY).withColumns({c: redact(F.col(c)) for c in ("title", "summary")})
    return redacted.join(turns, on=KEY, how="full_outer").select(*redacted.columns, F.coalesce(listed, empty).alias("messages"))


def _of_conversations(tables: dict[str, DataFrame], ids: DataFrame, how: str) -> dict[str, DataFrame]:
    """Each table's rows that belong to the conversations ``ids`` (how = 'left_semi')
    or do not (how = 'left_anti')."""
    picked = {name: tables[name].join(ids.select(F.col("id").alias(column)), on=column, how=how) for name, column in OWN_COLUMN.items()}
    for name, source in BY_REQUEST.items():
        requests = tables[source].join(ids.select(F.col("id").alias(KEY)), on=KEY, how="left_semi").select("request_id")
        picked[name] = tables[name].join(requests, on="request_id", how=how)
    named = J.field(J.json_object(F.col("body")), KEY)
    lines = spread(tables[IN_BODY]).withColumn("_id", F.when(J.is_string(named), F.try_variant_get(named, "$", "string")))
    picked[IN_BODY] = lines.join(ids.select(F.col("id").alias("_id")), on="_id", how=how)
    return {name: rows.select(*tables[name].columns) for name, rows in picked.items()}


def cancelled(threads: DataFrame) -> DataFrame:
    return threads.filter(F.col("status") == CANCELLED).select("id")


def rows_to_erase(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id) of every row held about a cancelled conversation;
    ``row_id`` is the table's first column. ``tables`` has all of
    ``HOLDS_CONVERSATIONS``."""
    doomed = _of_conversations(tables, cancelled(tables["chat_threads"]), "left_semi")
    lists = [rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_id")) for name, rows in doomed.items()]
    out = lists[0]
    for rows in lists[1:]:
        out = out.unionByName(rows)
    return out.distinct()


def without_cancelled(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables without the rows that ``rows_to_erase`` names."""
    return _of_conversations(tables, cancelled(tables["chat_threads"]), "left_anti")
