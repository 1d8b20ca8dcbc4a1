"""Helpers for starting streaming jobs and persisting state between micro-batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loangauge.functions.money import total
from loangauge.operators.joins import prefilter_by_keys, stack
from loangauge.session import create_literal_df
from loangauge.sources.parquet import overwrite, publish, read_published
from loangauge.sources.stored import partition_filter
from loangauge.streaming.log import CompactedLog

# Keyword arguments of ``DataStreamWriter.trigger``, such as {"availableNow": True}.
Trigger = Mapping[str, object] | None

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming ``query`` and a ``result`` callable that reads its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch. After a restart, the last batch may be replayed with the same ID."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(process_batch).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session configures its own."""
    unset_keys = [
        key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def publish_each_batch(
    totals: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
    trigger: Trigger = None,
) -> RunningJob:
    """After each batch, apply ``transform`` to the complete streaming aggregate and overwrite ``<folder>/published``.

    Intended for results with one row per day or month, which are written as a single file. Uses ``repartition``
    because ``coalesce`` would run every partition of the final aggregation in a single task.
    """
    spark = totals.sparkSession
    output_path = f"{folder}/published"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        publish(transform(batch_df).repartition(1), output_path)

    query = start(totals, folder, process_batch, trigger, output_mode="complete")
    return RunningJob(
        query,
        lambda: read_published(
            spark,
            output_path,
            transform(create_literal_df(spark, totals.schema)).schema,
        ),
    )


def read_batch_with_history(
    log: CompactedLog,
    batch_id: int,
    partitions: Iterable[Sequence[int]],
    key_columns: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return a logged batch, flagged ``is_new``, and a superset of earlier rows in ``partitions`` with matching keys.

    Pass the ``row_count`` returned by ``log.write`` to avoid an extra scan to size the batch.
    """
    new_rows = log.rows_of(batch_id).withColumn("is_new", F.lit(True))
    history = (
        log.before(batch_id)
        .filter(partition_filter(log.partition_by, partitions))
        .withColumn("is_new", F.lit(False))
    )
    return (
        stack(
            [
                new_rows,
                prefilter_by_keys(
                    history, new_rows.select(*key_columns), count=row_count
                ),
            ]
        )
        if batch_id
        else new_rows
    )


@dataclass(frozen=True)
class DoubleBufferedState:
    """A state table that each batch derives from the previous batch's state.

    Writes alternate between two folders, so a replayed batch can still read the state it started from.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_literal_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def save_after(self, batch_id: int, df: DataFrame) -> DataFrame:
        return overwrite(df.to(self.schema), self._folder(batch_id))

    def add(
        self, batch_id: int, deltas: Iterable[DataFrame], by: Sequence[str]
    ) -> DataFrame:
        """Add a batch's ``deltas`` to the running totals and save them, summing every column not in ``by``."""
        sums = (total(name).alias(name) for name in self.schema.names if name not in by)
        return self.save_after(
            batch_id, stack([self.before(batch_id), *deltas]).groupBy(*by).agg(*sums)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/after-{'odd' if batch_id % 2 else 'even'}-batch"
