"""Session settings the jobs rely on.

All times are UTC, and telemetry lines may repeat a JSON key (the last value
counts). Both are runtime SQL settings, so the jobs apply them to whatever
session they are handed instead of requiring a particular builder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job depends on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "parlance",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster pass no master and let spark-submit decide; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits an
    executor core's memory (AQE coalesces small ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        **RUNTIME_SETTINGS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse.

    Jobs that cut lineage write there; both settings name storage that every
    executor reaches. The session's settings stay as they are.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's output."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Give Spark's RDD checkpoints the shared folder when they have none."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def ship_by_value(module) -> None:
    """Serialise ``module``'s own functions by value into Python tasks.

    Modules that those functions import are still looked up on the executors,
    so a cluster needs the package there (``spark-submit --py-files``).
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it back.

    Used where several branches of one job read the same expensive
    intermediate (column pruning makes each branch's plan differ, so Spark
    would otherwise compute it once per branch). This also cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
