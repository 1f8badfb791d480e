"""Spark jobs for language-model telemetry and chat transcripts.

The package turns the tables of a chat application (conversations, messages,
model-call logs, audit rows) and the raw inputs its jobs take in (telemetry
lines, conversation events, model-call results, archived provider responses)
into validated, deduplicated, redacted tables and dashboard reports.

Layout:

* ``sources``    typed scans of the stored tables and raw inputs
* ``functions``  column expressions (redaction, routing, JSON, text escaping)
* ``operators``  DataFrame -> DataFrame jobs
* ``plans``      multi-step jobs that write tables (ingest, turn processing)
* ``streaming``  Structured Streaming versions of ingest, dashboard and
                 conversation state
* ``jobs``       one function per named query, taking ``(spark, root)``;
                 ``python -m parlance <module>.<function> <root>`` runs one
"""

__version__ = "0.1.0"
