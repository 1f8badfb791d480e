import random
import re
import time

from pyspark.sql import functions as F

from parlance.functions.redaction import REDACTION_RULES, apply_rule, preview, redact
from parlance.operators import telemetry as TL
from parlance.sources import read_table

# Made-up contact details and keys for the test.
LETTERS = "abcdefghijklmnop"
CASES = [
    ("mail a.b+c@example.org now", "mail [redacted-email] now"),
    ("5555550100@example.org", "[redacted-email]"),
    ("call 555-555-0100", "call [redacted-phone]"),
    ("call +1 555-555-0100", "call +[redacted-phone]"),
    ("(555) 555-0100", "([redacted-phone]"),
    ("1234567", "[redacted-phone]"),
    ("123456", "123456"),
    ("1234567890123456", "1234567890123456"),
    ("ssn 000-12-3456", "ssn [redacted-ssn]"),
    ("the bearer of news", "the Bearer [redacted-token] news"),
    ("Bearer 5555550100", "Bearer [redacted-phone]"),
    (f"Bearer sk-{LETTERS}", "Bearer [redacted-token]"),
    (f"sk-{LETTERS}", "[redacted-api-key]"),
    (f"task-{LETTERS}", "ta[redacted-api-key]"),
    (f"sk-proj-{LETTERS}", f"sk-proj-{LETTERS}"),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, t string")
    got = {r["i"]: r["r"] for r in df.select("i", redact(F.col("t")).alias("r")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_preview_redacts_before_cutting(spark):
    text = "x" * 175 + " a@example.org"
    (row,) = spark.createDataFrame([(text,)], "t string").select(preview(F.col("t"), 180).alias("p")).collect()
    assert row["p"] == "x" * 175 + " [red"


def test_unicode_classes(spark):
    # Arabic-Indic digits are digits and U+001F is white space in Python's sense.
    texts = ["call ٥٥٥٥٥٥٠١٠٠ now", "call 555\x1f555\x1f0100", "nbsp 555 555 0100"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(redact(F.col("t"))).collect()]
    assert got == ["call [redacted-phone] now", "call [redacted-phone]", "nbsp [redacted-phone]"]


def test_api_keys_with_a_long_s(spark):
    # Ignoring case, the rule's s also matches U+017F. The key is made up for the test.
    (row,) = spark.createDataFrame([(f"\u017fk-{LETTERS}",)], "t string").select(redact(F.col("t")).alias("r")).collect()
    assert row["r"] == "[redacted-api-key]"


def test_redacted_texts_hold_no_address_or_key(spark, sf001):
    kept = {name: re.compile(pattern) for name, pattern, _ in REDACTION_RULES if name in ("email", "api_key")}
    for r in TL.redact_pii(read_table(spark, sf001, "model_calls")).collect():
        for column in ("input_text", "output_text", "error_message"):
            assert not any(rule.search(r[column] or "") for rule in kept.values())


def test_document_counts_are_the_markers_added(spark, sf001):
    docs = {r["doc_id"]: r["text"] or "" for r in read_table(spark, sf001, "documents").collect()}
    for r in TL.redact_documents(read_table(spark, sf001, "documents")).collect():
        assert r["redactions"] == (r["text_redacted"] or "").count("[redacted-") - docs[r["doc_id"]].count("[redacted-")


def test_exposure_audit_counts(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    got = {(r["column_name"], r["rule"]): r["rows_matched"] for r in TL.pii_exposure_audit(logs).collect()}
    assert len(got) == 15
    rows = logs.select("input_preview", "output_preview", "error_message").collect()
    names = ["email", "phone", "ssn", "bearer_token", "api_key"]
    for col in ("input_preview", "output_preview", "error_message"):
        for name, (pattern, _) in zip(names, [(re.compile(rule), marker) for _, rule, marker in REDACTION_RULES]):
            expected = sum(1 for r in rows if r[col] is not None and pattern.search(r[col]))
            assert got[(col, name)] == expected, (col, name)


def test_error_messages_grouped_after_redaction(spark, sf001):
    import collections

    calls = read_table(spark, sf001, "model_calls")
    got = TL.provider_error_messages(calls).collect()
    counts = collections.Counter()
    redacted = {r["request_id"]: r["error_message"] for r in TL.redact_pii(calls).collect()}
    for r in calls.collect():
        if r["status"] != "success":
            msg = redacted[r["request_id"]] or None
            counts[(r["provider"], r["error_type"], msg)] += 1
    for r in got:
        assert counts[(r["provider"], r["error_type"], r["error_message"])] == r["calls"]
        assert 1 <= r["rank"] <= 5


def test_addresses_match_where_python_finds_them(spark):
    # Made-up fragments that put addresses next to each other and into longer runs.
    rng = random.Random(5)
    parts = ["a", "b1", "_", "@", "@", ".", ".co", ".com", "-", " ", "é", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(5000)]
    rule, marker = re.compile(REDACTION_RULES[0][1]), REDACTION_RULES[0][2]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", apply_rule("email", F.col("t")).alias("r")).collect()
    assert sum(marker in r["r"] for r in rows) > 500
    assert all(r["r"] == rule.sub(marker, r["t"]) for r in rows)


def test_time_grows_with_length_only(spark):
    # A pattern that tried every letter as a first one would need hours for this.
    text = "a" * 2_000_000 + " someone@example.org"
    df = spark.createDataFrame([(text,)], "t string")
    start = time.monotonic()
    (row,) = df.select(F.right(redact(F.col("t")), F.lit(17)).alias("end")).collect()
    assert row["end"] == " [redacted-email]"
    assert time.monotonic() - start < 60
