"""Helpers to materialize intermediate tables on shared storage and run independent Spark actions concurrently."""

import contextlib
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hallwatch.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options for tables of IDs, timestamps and scores. The Parquet v2 writer delta-encodes such columns.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_TINY_TABLE_BYTES = 256 << 10
_scope: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hallwatch-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage, deleted when its scratch scope or the application exits."""
    path, cleanup = Folder(spark, get_checkpoint_dir(spark)).make_temporary_child(
        f"hallwatch-{purpose}"
    )
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextlib.contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this scope's scratch tables on exit. Yields a function to materialize results that must outlive it."""
    outer_context = copy_context()
    with contextlib.ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield partial(outer_context.run, materialize)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads it back.

    This avoids recomputation downstream and survives executor loss. It also gives Spark accurate size statistics,
    so the table is broadcast only if it really is small. A tiny table is coalesced to one partition, which Spark
    can group and sort without a shuffle. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "table")
    rows.write.options(**options).mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return (
        materialized_df.coalesce(1)
        if Folder(spark, path).size() <= _TINY_TABLE_BYTES
        else materialized_df
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation(uuid.uuid4().hex)
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame, column: str = "*") -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or the non-null values of ``column``, in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, count=F.count(column))
    return materialized_df, metrics["count"]


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for a CPU-bound stage, which Spark would under-partition based on byte size alone."""
    return max(1, min(math.ceil(rows / rows_per_task), parallelism(spark)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
