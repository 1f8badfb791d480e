"""Jobs that write tables: ingest, request tables, normalised responses,
telemetry lines, conversation upserts and turn processing.

Tables live under a store folder as ``<store>/<table>.parquet`` datasets.
Appends are idempotent where the data allows (ingest anti-joins stored ids,
line emission skips calls already written); upserts write the new version of
a table to a new output store, since Parquet has no in-place update. No job
removes or replaces data it did not write in the same run.
"""
