"""Spark session configuration, checkpoint management and job execution helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthwatt.sources import files

K = TypeVar("K")
V = TypeVar("V")

_SCAN_DEFAULTS = {
    # Readings compress to about three bytes each, so Spark's default minimum split
    # of 4 MB contains over a million timestamps to parse and leaves cores idle.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A daily row with three sums per slot exceeds Spark's default 100-field limit for whole-stage codegen.
    "spark.sql.codegen.maxFields": "160",
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A training run generates several hundred classes; cache them all so that repeated steps reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Three to five million readings in Parquet, which a task can sort or aggregate in a few hundred MB of memory.
_READING_BYTES_PER_TASK = 8 * 1024 * 1024

# AQE coalesces shuffle partitions by compressed size, but daily rows with slot data are several times larger in memory.
_MERGED_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MERGED_BYTES_PER_TASK = 16 * 1024 * 1024
_MERGING_SWITCHES = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_MAX_CONCURRENT_JOBS = 8

# When `spark.executor.cores` is unset, an executor may use every core on its host.
_ASSUMED_EXECUTOR_CORES = 8

# Checkpoint directories written by `materialize` in the innermost `released_checkpoints` block.
_block_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "block_checkpoints", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the Spark UI disabled. If `master` is omitted, use the spark-submit setting."""
    builder = SparkSession.builder.appName("hearthwatt").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return with_scan_defaults(builder.getOrCreate())


def with_scan_defaults(spark: SparkSession) -> SparkSession:
    """Apply scan defaults tuned for meter readings without overriding existing session settings."""
    for key, value in _SCAN_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_partitions_to_input(spark: SparkSession, parquet_bytes: int) -> None:
    """Increase scan and shuffle partition counts with the input size to limit the data per task.

    Neither count is ever reduced, though AQE still coalesces small shuffle partitions. When tasks outnumber cores,
    the advisory partition size is set to 16 MB unless it is already configured.
    """
    n_tasks = math.ceil(parquet_bytes / _READING_BYTES_PER_TASK)
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
    }
    # `initialPartitionNum` only takes effect when AQE partition coalescing is enabled.
    if any(spark.conf.get(flag).lower() == "false" for flag in _MERGING_SWITCHES):
        defaults["spark.sql.shuffle.partitions"] = spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
    for key, default in defaults.items():
        if n_tasks > int(spark.conf.get(key, None) or default):
            spark.conf.set(key, n_tasks)
    if (
        n_tasks > spark.sparkContext.defaultParallelism
        and spark.conf.get(_MERGED_SIZE_SETTING, None) is None
    ):
        spark.conf.set(_MERGED_SIZE_SETTING, _MERGED_BYTES_PER_TASK)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_heap_bytes_per_task(spark: SparkSession) -> int:
    """Return the executor heap size per concurrent task, in bytes."""
    sc = spark.sparkContext
    if _is_local_mode(spark):
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // sc.defaultParallelism
        )
    conf = sc._jsc.getConf()
    n_tasks = conf.getInt(
        "spark.executor.cores", _ASSUMED_EXECUTOR_CORES
    ) // conf.getInt("spark.task.cpus", 1)
    return conf.getSizeAsBytes("spark.executor.memory", "1g") // max(n_tasks, 1)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share, from `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="hearthwatt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/hearthwatt/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique temporary directory for staging large data and delete it on exit."""
    scratch_dir = make_unique_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"{scratch_dir} could not be made as a new folder.")
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_dirs := _block_checkpoints.get()) is not None:
        checkpoint_dirs.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def released_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints `materialize` wrote in this block. Do not use their DataFrames afterwards."""
    checkpoint_dirs: list[str] = []
    token = _block_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _block_checkpoints.reset(token)
        for fs, hadoop_path in (
            files.resolve_hadoop_path(spark, path) for path in checkpoint_dirs
        ):
            fs.delete(hadoop_path, True)


def collect_aggregates(df: DataFrame, *agg_exprs: str) -> Row:
    """Evaluate SQL aggregate expressions over all of `df` and return the single result row."""
    (row,) = df.selectExpr(*agg_exprs).collect()
    return row


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted parameters, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_task_count(df: DataFrame) -> int:
    """Return a task count that uses every core without increasing the partition size of `df`.

    Intended for scans and materialized DataFrames: calling it on a plan with a pending shuffle triggers that shuffle.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark jobs in a thread pool so that small jobs do not block each other."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap each job separately: threads sharing a wrapper would overwrite each other's Spark local properties.
        wrapped_jobs = {
            name: inheritable_thread_target(spark)(job) for name, job in jobs.items()
        }
        futures = {
            name: pool.submit(copy_context().run, job)
            for name, job in wrapped_jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
