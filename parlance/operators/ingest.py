"""Telemetry ingest: validate raw lines, keep the first valid arrival per
request id, and store it once.

Validation checks JSON types only, in the payload schema's lax sense: an
integer field takes a JSON integer, a number with zero fraction, true or
false, or a string of ASCII digits; a string field takes only a JSON string.
Negative latency, empty strings, any status and unparseable times pass.

First write wins forever: a request id already stored is never written
again, whatever a resend carries, and an invalid line never claims an id.
Ids are ordered but not dense: a new row's id is the stored maximum plus its
arrival order offset, so no global row numbering is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.operators.parallel import spread
from parlance.session import materialize

REQUIRED_TEXT = ["request_id", "conversation_id", "session_id", "provider", "model", "status", "started_at", "finished_at"]
OPTIONAL_INT = ["prompt_tokens", "completion_tokens", "total_tokens"]
OPTIONAL_TEXT = ["input_preview", "output_preview", "error_message", "error_type"]
PAYLOAD_FIELDS = [
    "request_id", "conversation_id", "session_id", "provider", "model", "status", "latency_ms",
    "prompt_tokens", "completion_tokens", "total_tokens", "input_preview", "output_preview",
    "error_message", "error_type", "started_at", "finished_at", "raw_payload",
]
LOG_COLUMNS = ["id", *PAYLOAD_FIELDS, "created_at"]
ACCEPTED = "accepted"


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Every raw line with its typed payload fields, ``valid`` and
    ``reject_reason`` (null when valid). ``request_id`` is the parsed value
    whenever it is a JSON string, even on invalid lines.

    The body is parsed once and each field extracted once, in separate
    projections, so the type checks read columns instead of re-parsing.
    """
    return _checked(_fields(raw))


def _fields(raw: DataFrame) -> DataFrame:
    """Raw lines with each payload field's JSON value and its type."""
    objs = spread(raw).select("arrival_seq", "arrived_at", "body", J.json_object(F.col("body")).alias("_obj"))
    return objs.select(
        "arrival_seq", "arrived_at", "body", "_obj",
        *[J.field(F.col("_obj"), name).alias(f"_v_{name}") for name in PAYLOAD_FIELDS],
    ).select("*", *[J.type_name(_v(name)).alias(f"_t_{name}") for name in PAYLOAD_FIELDS])


def _checked(fields: DataFrame) -> DataFrame:
    """The typed values of ``_fields`` and whether they make a valid payload."""
    values: dict[str, Column] = {
        name: F.when(_t(name) == "STRING", F.try_variant_get(_v(name), "$", "string"))
        for name in REQUIRED_TEXT + OPTIONAL_TEXT
    }
    for name in ["latency_ms", *OPTIONAL_INT]:
        values[name] = J.lenient_integer(_v(name), _t(name))
    values["raw_payload"] = F.when(_t("raw_payload").startswith("OBJECT"), F.to_json(_v("raw_payload")))
    typed = fields.select("*", *[values[name].alias(name) for name in PAYLOAD_FIELDS])

    def given(name: str) -> Column:
        return _v(name).isNotNull() & (_t(name) != "VOID")

    checks: list[tuple[Column, str]] = [(F.col("_obj").isNull(), "not a single JSON object")]
    for name in REQUIRED_TEXT:
        checks.append((_v(name).isNull(), f"{name} missing"))
        checks.append((_t(name) != "STRING", f"{name} not a string"))
    checks.append((_v("latency_ms").isNull(), "latency_ms missing"))
    checks.append((F.col("latency_ms").isNull(), "latency_ms not an integer"))
    for name in OPTIONAL_INT:
        checks.append((given(name) & F.col(name).isNull(), f"{name} not an integer"))
    for name in OPTIONAL_TEXT:
        checks.append((given(name) & (_t(name) != "STRING"), f"{name} not a string"))
    checks.append((_v("raw_payload").isNull(), "raw_payload missing"))
    checks.append((F.col("raw_payload").isNull(), "raw_payload not an object"))

    # The first failing check names the reason; a flat coalesce keeps the
    # generated code shallow.
    reason = F.coalesce(*[F.when(cond, F.lit(text)) for cond, text in checks], F.lit(None).cast("string"))
    return typed.select(
        "arrival_seq",
        "arrived_at",
        "body",
        *PAYLOAD_FIELDS,
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
    )


# Fields a rejected line may lack that its raw payload repeats under the same names.
REPEATED_TEXT = ["provider", "model", "status"]


def repaired_payloads(raw: DataFrame) -> DataFrame:
    """``parse_payloads`` with values taken from the raw payload where the
    line's own are no use.

    Provider, model, status and latency that are missing or of a wrong type
    come from the raw payload, token counts of a wrong type from its usage (no
    count when there is none). A line that is valid as it stands is unchanged.
    """
    def kept_or(name: str, usable: Column, path: str) -> Column:
        return F.when(F.coalesce(usable, F.lit(False)), _v(name)).otherwise(F.try_variant_get(_v("raw_payload"), path, "variant"))

    def integer(value: Column) -> Column:
        return J.lenient_integer(value).isNotNull()

    values = {name: kept_or(name, _t(name) == "STRING", f"$.{name}") for name in REPEATED_TEXT}
    values["latency_ms"] = kept_or("latency_ms", integer(_v("latency_ms")), "$.latency_ms")
    for name in OPTIONAL_INT:
        no_count = _v(name).isNull() | (_t(name) == "VOID")
        values[name] = kept_or(name, no_count | integer(_v(name)), f"$.usage.{name}")
    repaired = _fields(raw).withColumns({f"_v_{name}": value for name, value in values.items()})
    # A count that is no integer there either is left out.
    repaired = repaired.withColumns({f"_v_{name}": F.when(integer(_v(name)), _v(name)) for name in OPTIONAL_INT})
    return _checked(repaired.withColumns({f"_t_{name}": J.type_name(_v(name)) for name in values}))


def dead_letters(parsed: DataFrame, logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired lines, lines beyond repair) among the rejected ones.

    A repaired line counts only when no valid line carries its request id and
    ``logs`` does not hold it; copies of an id are all returned.
    """
    repaired = materialize(repaired_payloads(rejected_lines(parsed)))
    known = stored_ids(parsed.filter("valid")).unionByName(stored_ids(logs))
    return valid_lines(repaired).join(known, on="request_id", how="left_anti"), rejected_lines(repaired)


def reingest_dead_letters(parsed: DataFrame, logs: DataFrame) -> DataFrame:
    """The calls that repairing rejected lines saves, each from its first line."""
    return first_valid_arrivals(dead_letters(parsed, logs)[0]).select(
        "request_id", "arrival_seq", "conversation_id", *REPEATED_TEXT, "latency_ms", *OPTIONAL_INT)


def validate_payloads(raw: DataFrame) -> DataFrame:
    """arrival_seq, parsed request_id, valid and reject_reason per line."""
    return parse_payloads(raw).select("arrival_seq", "request_id", "valid", "reject_reason")


def valid_lines(parsed: DataFrame) -> DataFrame:
    return J.keep_where(parsed, "valid")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their reason, kept whole for the quarantine table."""
    flagged = parsed.select("arrival_seq", "arrived_at", "body", "reject_reason", (~F.col("valid")).alias("_rejected"))
    return J.keep_where(flagged, "_rejected").drop("_rejected")


def ingest_receipts(parsed: DataFrame) -> DataFrame:
    """An accepted receipt for every valid line, duplicates included."""
    return valid_lines(parsed).select("arrival_seq", "request_id", F.lit(True).alias("accepted"))


def first_valid_arrivals(parsed: DataFrame) -> DataFrame:
    """Per request id among valid lines: the first arrival's fields, its
    ``arrival_seq`` and ``arrived_at``, and ``arrivals``, the number of valid
    lines carrying the id.

    An aggregation (``min`` of a struct led by ``arrival_seq``) rather than a
    window, so an id resent many times collapses map-side before the shuffle.
    """
    first = F.min(F.when(F.col("valid"), F.struct("arrival_seq", "arrived_at", *PAYLOAD_FIELDS)))
    return (
        parsed.groupBy("request_id")
        .agg(first.alias("_first"), F.count(F.when(F.col("valid"), 1)).alias("arrivals"))
        .filter(F.col("arrivals") > 0)
        .select("request_id", "arrivals", *[F.col(f"_first.{c}").alias(c) for c in ("arrival_seq", "arrived_at", *PAYLOAD_FIELDS[1:])])
    )


def dedup_requests(parsed: DataFrame) -> DataFrame:
    return first_valid_arrivals(parsed).select("request_id", "arrival_seq", "arrivals", "latency_ms", "status")


def stored_ids(logs: DataFrame) -> DataFrame:
    return logs.select("request_id").filter(F.col("request_id").isNotNull())


def new_arrivals(parsed: DataFrame, logs: DataFrame) -> DataFrame:
    """First valid arrivals whose request id is not stored yet."""
    return first_valid_arrivals(parsed).join(stored_ids(logs), on="request_id", how="left_anti")


def new_logs(parsed: DataFrame, logs: DataFrame) -> DataFrame:
    return new_arrivals(parsed, logs).select("request_id", "arrival_seq")


def id_base(table: DataFrame) -> Column:
    """One plus the largest stored id (1 for an empty table), as a scalar column."""
    return F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)


def assign_ids(rows: DataFrame, base_id: DataFrame, base_seq: DataFrame) -> DataFrame:
    """``id = base_id + arrival_seq - base_seq``: unique, above every stored id
    and rising with arrival order. ``base_id`` and ``base_seq`` are one-row
    frames (columns ``_base_id`` and ``_base_seq``)."""
    return (
        rows.crossJoin(F.broadcast(base_id)).crossJoin(F.broadcast(base_seq))
        .withColumn("id", F.col("_base_id") + F.col("arrival_seq") - F.col("_base_seq"))
        .drop("_base_id", "_base_seq")
    )


def log_rows(arrivals: DataFrame) -> DataFrame:
    """Stored-log columns from new arrivals carrying ``id``."""
    return arrivals.withColumn("created_at", F.date_trunc("second", F.col("arrived_at"))).select(*LOG_COLUMNS)


def audit_rows(arrivals: DataFrame) -> DataFrame:
    """One accepted audit row per new arrival carrying the audit ``id``."""
    return arrivals.select(
        "id",
        "request_id",
        F.lit(ACCEPTED).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        F.date_trunc("second", F.col("arrived_at")).alias("created_at"),
    )


def ingest_batch(raw: DataFrame, logs: DataFrame, audit: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The whole ingest of a batch of lines against the stored tables.

    Returns (new log rows, new audit rows, receipts, rejected lines).
    """
    parsed = parse_payloads(raw)
    base_seq = raw.agg(F.min("arrival_seq").alias("_base_seq"))
    fresh = new_arrivals(parsed, logs)
    new_log_rows = log_rows(assign_ids(fresh, logs.agg(id_base(logs).alias("_base_id")), base_seq))
    new_audit_rows = audit_rows(assign_ids(fresh, audit.agg(id_base(audit).alias("_base_id")), base_seq))
    return new_log_rows, new_audit_rows, ingest_receipts(parsed), rejected_lines(parsed)


def line_outcomes(parsed: DataFrame, logs: DataFrame) -> DataFrame:
    """``arrival_seq``, ``request_id`` and ``outcome`` of every parsed line:
    'rejected' when invalid, 'stored' for the first valid line of an id that
    ``logs`` lacks, else 'duplicate'."""
    stored = new_arrivals(parsed, logs).select("arrival_seq", F.lit("stored").alias("_stored"))
    return parsed.join(stored, on="arrival_seq", how="left").select(
        "arrival_seq", "request_id",
        F.when(~F.col("valid"), F.lit("rejected")).otherwise(F.coalesce("_stored", F.lit("duplicate"))).alias("outcome"))


def _canonical(name: str) -> Column:
    """A comparable text form of a validated field; null and absent are equal."""
    value = J.with_plain_numbers(F.col(name)) if name == "raw_payload" else F.col(name).cast("string")
    return F.coalesce(value, F.lit("\u0000null"))


def payload_resend_conflicts(parsed: DataFrame) -> DataFrame:
    """Request ids whose valid lines disagree, with the fields that changed.

    Ids are counted first, and only lines of ids sent more than once are
    compared, so the payloads of all others are never shuffled. A field
    differs from the first arrival in some later arrival exactly when its
    values are not all equal, so the changed fields are those whose least and
    greatest canonical values differ; no join back to the first arrival is
    needed. ``raw_payload`` compares as JSON: 100, 100.0 and 1e2 are equal.
    """
    valid = materialize(valid_lines(parsed.select("valid", *PAYLOAD_FIELDS)))
    resent = valid.groupBy("request_id").agg(F.count(F.lit(1)).alias("arrivals")).filter(F.col("arrivals") > 1)
    compared = [c for c in PAYLOAD_FIELDS if c != "request_id"]
    canon = valid.join(resent.select("request_id"), on="request_id", how="left_semi").select(
        "request_id", *[_canonical(c).alias(c) for c in compared])
    # Versions are counted on a digest of the canonical payload, so the
    # distinct count shuffles 64 characters per line, not the payload.
    whole = F.sha2(F.to_json(F.array(*[F.col(c) for c in compared])), 256)
    agg = canon.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct(whole).alias("versions"),
        *[(F.min(c) != F.max(c)).alias(f"_d_{c}") for c in compared],
    )
    changed = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared]), lambda x: x.isNotNull()
    ))
    return agg.filter(F.col("versions") > 1).select("request_id", "arrivals", "versions", changed.alias("changed_fields"))


def audit_reconciliation(logs: DataFrame, audit: DataFrame) -> DataFrame:
    """Request ids stored without exactly one audit row, or audited without
    a stored log; a null id counts as one value.

    Both sides are reduced to one row per id before the join. Non-null ids
    join on plain equality, which reuses the aggregations' partitioning; the
    single null-id group of each side is matched separately.
    """
    stored = logs.groupBy("request_id").agg(F.lit(True).alias("in_logs"))
    audited = audit.groupBy("request_id").agg(F.count(F.lit(1)).alias("audit_rows"))
    known = stored.filter(F.col("request_id").isNotNull()).join(
        audited.filter(F.col("request_id").isNotNull()), on="request_id", how="full_outer"
    )
    null_side = (
        stored.filter(F.col("request_id").isNull()).select("request_id", "in_logs", F.lit(None).cast("long").alias("audit_rows"))
        .unionByName(audited.filter(F.col("request_id").isNull()).select("request_id", F.lit(None).cast("boolean").alias("in_logs"), "audit_rows"))
        .groupBy("request_id").agg(F.max("in_logs").alias("in_logs"), F.max("audit_rows").alias("audit_rows"))
    )
    joined = known.unionByName(null_side).select(
        "request_id",
        F.coalesce(F.col("in_logs"), F.lit(False)).alias("in_logs"),
        F.coalesce(F.col("audit_rows"), F.lit(0)).cast("long").alias("audit_rows"),
    )
    return joined.filter((F.col("in_logs") & (F.col("audit_rows") != 1)) | (~F.col("in_logs") & (F.col("audit_rows") > 0)))


# Reference SQL (DuckDB) over views named inference_logs and ingest_events.
AUDIT_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT request_id, true AS present FROM inference_logs),
     a AS (SELECT request_id, count(*) AS audit_rows FROM ingest_events GROUP BY request_id)
SELECT coalesce(l.request_id, a.request_id) AS request_id,
       coalesce(l.present, false) AS in_logs,
       coalesce(a.audit_rows, 0) AS audit_rows
FROM l FULL OUTER JOIN a ON l.request_id IS NOT DISTINCT FROM a.request_id
WHERE (coalesce(l.present, false) AND coalesce(a.audit_rows, 0) <> 1)
   OR (NOT coalesce(l.present, false) AND coalesce(a.audit_rows, 0) > 0)
"""
