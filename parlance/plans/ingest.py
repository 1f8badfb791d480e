"""The telemetry ingest job: validate, quarantine, store once, audit, receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import ingest as ops
from parlance.plans.store import Run
from parlance.session import materialize
from parlance.sources import read_table
from parlance.sources.lines import numbered_lines, read_payload_lines

QUARANTINE = "telemetry_quarantine"
FILE_QUARANTINE = "telemetry_file_quarantine"


def ingest_lines(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Ingest raw lines (``arrival_seq``, ``arrived_at``, ``body``) into the
    tables under ``store`` and return the receipts.

    First valid arrivals of ids not yet stored are added to ``inference_logs``
    and each gets one ``accepted`` row in ``ingest_events``; rejected lines go
    to the quarantine table with their reason. All three show at once (see
    ``plans.store.Run``): after a stop at any point the job is run again.
    Running it on lines already taken in adds nothing. The validated lines are
    written once to the checkpoint folder and every output is derived from
    that copy.
    """
    parsed = materialize(ops.parse_payloads(lines.select("arrival_seq", "arrived_at", "body")))
    known = read_table(spark, store, QUARANTINE).select("arrival_seq", "body")
    _store(spark, parsed, ops.rejected_lines(parsed).join(known, on=["arrival_seq", "body"], how="left_anti"), QUARANTINE, store)
    return ops.ingest_receipts(parsed)


def _store(spark: SparkSession, parsed: DataFrame, rejected: DataFrame, quarantine: str, store: str) -> None:
    """Add the logs of new ids, one audit row for each, and the rejected lines."""
    logs = read_table(spark, store, "inference_logs")
    audit = read_table(spark, store, "ingest_events")
    base_seq = parsed.agg(F.min("arrival_seq").alias("_base_seq"))
    fresh = materialize(ops.new_arrivals(parsed, logs))
    run = Run(spark, store)
    run.add(ops.log_rows(ops.assign_ids(fresh, logs.agg(ops.id_base(logs).alias("_base_id")), base_seq)), "inference_logs")
    run.add(ops.audit_rows(ops.assign_ids(fresh, audit.agg(ops.id_base(audit).alias("_base_id")), base_seq)), "ingest_events")
    run.add(rejected, quarantine)
    run.finish()


def reingest_dead_letters(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Repair rejected lines from the raw payload they carry and add the calls
    that ``store`` lacks, each with its audit row. Lines beyond repair go to
    the quarantine table, where ingest may have put them already."""
    parsed = materialize(ops.parse_payloads(lines.select("arrival_seq", "arrived_at", "body")))
    repaired, hopeless = ops.dead_letters(parsed, read_table(spark, store, "inference_logs"))
    known = read_table(spark, store, QUARANTINE).select("arrival_seq", "body")
    _store(spark, repaired, hopeless.join(known, on=["arrival_seq", "body"], how="left_anti"), QUARANTINE, store)


def payload_file_outcomes(lines: DataFrame, parsed: DataFrame, logs: DataFrame) -> DataFrame:
    """``file``, ``line_number``, ``request_id`` and ``outcome`` (see
    ``operators.ingest.line_outcomes``) of every line."""
    places = lines.select("arrival_seq", "file", "line_number")
    return places.join(ops.line_outcomes(parsed, logs), on="arrival_seq").drop("arrival_seq")


def preview_payload_files(spark: SparkSession, path: str, logs: DataFrame) -> DataFrame:
    """What ``ingest_payload_files`` would do with every line under ``path``,
    without storing anything."""
    lines = numbered_lines(spark, path)
    return payload_file_outcomes(lines, materialize(ops.parse_payloads(lines).drop("body")), logs)


def ingest_payload_files(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Ingest the JSON-lines files under ``path`` into the tables under
    ``store`` and return the outcome of every line.

    Files are read in splits, so they may be of any size. Rejected lines go
    to a quarantine table with their file, line number and reason; a line
    already there is not added again.
    """
    lines = numbered_lines(spark, path)
    parsed = materialize(ops.parse_payloads(lines))
    outcomes = materialize(payload_file_outcomes(lines, parsed, read_table(spark, store, "inference_logs")))
    rejected = lines.select("arrival_seq", "file", "line_number").join(ops.rejected_lines(parsed), on="arrival_seq").drop("arrival_seq")
    known = read_table(spark, store, FILE_QUARANTINE).select("file", "line_number")
    _store(spark, parsed, rejected.join(known, on=["file", "line_number"], how="left_anti"), FILE_QUARANTINE, store)
    return outcomes


def ingest_telemetry(spark: SparkSession, lines_root: str, store: str) -> DataFrame:
    """Ingest the ``telemetry_payloads`` table under ``lines_root`` into ``store``."""
    return ingest_lines(spark, read_table(spark, lines_root, "telemetry_payloads"), store)


def quarantined(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, QUARANTINE)


def ingest_files(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Ingest JSON-lines telemetry files under ``path`` (see
    ``sources.lines``) into ``store``; returns the receipts."""
    return ingest_lines(spark, read_payload_lines(spark, path), store)
