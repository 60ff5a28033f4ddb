"""Spark session configuration, checkpointing and working directory helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so reuse generated code and workers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Arrow batch size limit for sending rows that contain full pages to a Python worker.
PYTHON_BATCH_BYTES = 512 << 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("broadsheet").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of `spark.sql.shuffle.partitions` and the default parallelism."""
    return max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def clamp_task_count(spark: SparkSession, num_tasks: int) -> int:
    """Clamp `num_tasks` between one task per core and `get_shuffle_partitions`."""
    return min(max(num_tasks, parallelism(spark)), get_shuffle_partitions(spark))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def limit_python_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to `PYTHON_BATCH_BYTES` plus one row within a `with` block.

    By default Spark sends thousands of pages per batch, and a Python worker retains the memory
    allocated for its largest batch until it exits.
    """
    return overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": PYTHON_BATCH_BYTES}
    )


@contextmanager
def fixed_partitioning(reference_df: DataFrame) -> Iterator[None]:
    """Use a fixed shuffle partition count within a `with` block.

    The count is derived from `reference_df`, a scan or checkpoint. Checkpoints created in the block
    preserve their partitioning, which is lost under adaptive query execution, so iterative jobs
    can join them repeatedly without reshuffling.
    """
    spark = reference_df.sparkSession
    static_plan_settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    }
    with overriding(spark, static_plan_settings):
        num_partitions = clamp_task_count(
            spark, reference_df.select("*").rdd.getNumPartitions()
        )
        with overriding(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="broadsheet-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for runs without an explicit output path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which provides predicate pushdown and accurate size statistics.

    A checkpoint inherits its plan's size estimate. An iterative self-join would square that
    estimate on every iteration, until query planning effectively hangs.
    """
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
