"""Spark session utilities: shared storage, checkpointing and parallel actions."""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CHECKPOINT_DIR_ENV_VAR = "LOANGAUGE_CHECKPOINT_DIR"
MAX_PARALLEL_ACTIONS = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Checkpoints hold intermediate results of a single run, so Spark can clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Allow tables bucketed by loan to be joined on loan and month without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A single report or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")


def create_spark_session(
    name: str = "loangauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's entry points. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, setting it on the SparkContext if unset.

    Falls back to ``LOANGAUGE_CHECKPOINT_DIR``, then to a directory in the Spark warehouse. On a cluster, a
    fallback on the local file system raises ``RuntimeError`` because executors would not share it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        checkpoint_dir = (
            os.environ.get(CHECKPOINT_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
        is_local_mode = sc.master.partition("[")[0] == "local"
        if urlparse(checkpoint_dir).scheme in ("", "file") and not is_local_mode:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/loangauge/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so they survive executor loss and keep their order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_plan(rows: DataFrame) -> DataFrame:
    """Pin the physical plan of ``rows`` so all passes assign the same row IDs and reuse shuffles. Nothing is persisted.

    Spark would otherwise replan each pass and compute file splits from the number of cores available at that time.
    """
    spark = rows.sparkSession
    internal_rdd = rows._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, rows._jdf.schema(), False
        ),
        spark,
    )


def write_and_count(
    rows: DataFrame, write_fn: Callable[[DataFrame], Result]
) -> tuple[Result, int]:
    """Write ``rows`` and return the write result and row count, using an observation to avoid a separate job."""
    observation = Observation()
    result = write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return result, observation.get["rows"]


def summarize_error(error: Exception) -> str:
    """Return the error type and message without the query plan or JVM stack trace that Spark appends."""
    message, *_ = re.split(r";\n|\n\tat ", str(error), maxsplit=1)
    return f"{type(error).__name__}: {message}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so short jobs can use cores left idle by long ones."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers.

    The limit drops no rows; it gives the optimizer the row count, so an empty relation can be pruned from a plan.
    """
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(schema)
    )
    return (
        spark.range(0, 1, numPartitions=1).select(F.inline(literals)).limit(len(rows))
    )
