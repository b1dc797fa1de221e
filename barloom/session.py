"""Spark session setup, configuration, and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Keep the last value for duplicate JSON keys. Spark reads this at execution time, so it has to stay set.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JSON compresses tenfold in a shuffle and is expensive to parse, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single session needs no artifact isolation, and disabling it speeds up class lookups for generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for a standalone job. The library also works with a caller-provided session."""
    options = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Apply the required settings to an existing session. Called when a data or raw directory is opened."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local mode falls back to a temporary directory. On a cluster that directory would be lost with
    its node, so a missing checkpoint directory raises an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="barloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory to truncate lineage. The result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until exit. Lineage is preserved, so blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
