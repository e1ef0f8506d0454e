"""Shared scratch space, checkpoints, size estimates and concurrent job submission."""

import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The directory may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shiplag-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/shiplag/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes: the file size for a scan, or the maximum value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total size in bytes of all tables that `df` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def iter_concurrent_results(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]], threads: int
) -> Iterator[Result]:
    """Run independent Spark actions concurrently, yielding results in order while later actions are still running."""
    with ThreadPoolExecutor(threads) as pool:
        yield from pool.map(
            operator.call, [inheritable_thread_target(spark)(task) for task in tasks]
        )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]], threads: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all results."""
    return list(iter_concurrent_results(spark, tasks, threads))
