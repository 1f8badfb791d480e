"""Writing tables under a store folder.

Each table has one layout, used by every write: stored logs are partitioned
by ingest date (so date-bounded reports prune whole folders), the others are
plain datasets.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.sources.tables import column_names, removed_name, run_path, table_path

# Table -> (partition column, how it is derived from the row).
PARTITIONS: dict[str, tuple[str, Callable[[], Column]]] = {
    "inference_logs": ("ingest_date", lambda: F.to_date("created_at")),
}


def _laid_out(df: DataFrame, name: str):
    cols = df.select(*column_names(name))
    if name not in PARTITIONS:
        return cols, None
    part, expr = PARTITIONS[name]
    return cols.withColumn(part, expr()), [part]


def append(df: DataFrame, store: str, name: str) -> None:
    """Append rows with the table's declared columns and layout."""
    rows, parts = _laid_out(df, name)
    writer = rows.write.mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(store, name))


def write_new(df: DataFrame, store: str, name: str) -> None:
    """Write a new version of a table into ``store``, where it must not exist
    yet (nothing is replaced or removed). ``store`` must not be the folder
    the rows are read from."""
    rows, parts = _laid_out(df, name)
    writer = rows.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(store, name))


class Run:
    """Changes to several tables of a store that show together or not at all.

    Each table's rows go to a folder of the run's own. ``finish`` then adds the
    run's name to the list that ``read_table`` follows; that is one small file,
    which is there or is not. A run that stops earlier leaves nothing to see,
    and the job is simply started again.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store, self.name = spark, store, uuid.uuid4().hex

    def _write(self, rows: DataFrame, table: str, parts: list[str] | None = None) -> None:
        rows.write.partitionBy(*(parts or ())).parquet(os.path.join(run_path(self.store, table), f"run={self.name}"))

    def add(self, df: DataFrame, name: str) -> None:
        """New rows of table ``name``, in its declared columns and layout."""
        rows, parts = _laid_out(df, name)
        self._write(rows, name, parts)

    def remove(self, df: DataFrame, name: str) -> None:
        """Stored rows of table ``name`` to move to its quarantine, by their ``id``."""
        self._write(df.select(*column_names(name)), removed_name(name))

    def finish(self) -> None:
        row = self.spark.createDataFrame([(self.name,)], "run STRING").coalesce(1)
        row.write.mode("append").parquet(run_path(self.store, "finished"))
