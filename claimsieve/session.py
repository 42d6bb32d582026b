"""Spark session configuration and helpers for the shared scratch and output directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These settings only tune Spark for the workload; they do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Waves and micro-batches rerun plans that generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Many rules in one scan can generate a method too long for the JVM to compile; have Spark split such code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
STREAM_DEFAULTS = {
    # Use RocksDB because streams that keep state for every key would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Directories created by `materialize` within the innermost `releasing_scratch` context.
_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("scratch")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. ``settings`` and cluster config override the SQL defaults."""
    builder = SparkSession.builder.appName("claimsieve")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimsieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark).rstrip('/')}/claimsieve/{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path for the job's tables."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    The result survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    _SCRATCH_DIRS.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_total(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute a count or sum in the same job. The total is 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, agg_expr.alias("total")))
    return materialized_df, observation.get.get("total") or 0


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories :func:`materialize` created in this context. Do not read them afterwards."""
    scratch_dirs: list[str] = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_DIRS.reset(token)
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_dirs):
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )
