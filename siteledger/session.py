"""Spark session setup, library configuration and checkpointing of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

ROWS_PER_TASK_KEY = "spark.siteledger.rowsPerTask"
INLINE_LIST_LIMIT_KEY = "spark.siteledger.inlineListLimit"
MICRO_BATCH_BYTES_KEY = "spark.siteledger.microBatchBytes"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also accept a caller-provided session."""
    builder = SparkSession.builder.appName("siteledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum input or output rows per key in one task. Keys above this skew threshold are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_inline_list_limit(spark: SparkSession) -> int:
    """Return the maximum number of patterns, terms or keys to inline in a query plan instead of using a join."""
    return int(spark.conf.get(INLINE_LIST_LIMIT_KEY, "1000"))


def get_micro_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of new files a stream reads per micro-batch."""
    return int(spark.conf.get(MICRO_BATCH_BYTES_KEY, str(256 * 2**30)))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose cost cannot be estimated from their input size.

    Uses the shuffle partition count, with at least one task per core. In local mode Spark's default of 200 is
    excessive, so the core count is used unless shuffle partitions are set explicitly.
    """
    cores = spark.sparkContext.defaultParallelism
    if (
        _is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return cores
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="siteledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output
        or f"{get_checkpoint_dir(spark).rstrip('/')}/siteledger-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and query planning stalls. Reading from Parquet resets it to the actual size.
    """
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so cores are not left idle during one step's final tasks and commit.

    Waits for all steps to finish, then returns their results or raises the first error in argument order.
    """
    get_checkpoint_dir(spark)
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(with_local_properties(step)) for step in steps]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
