"""A micro-batch log with automatic tiered compaction."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loangauge.operators.joins import stack
from loangauge.session import write_and_count, create_literal_df
from loangauge.sources.files import Location
from loangauge.sources.stored import cluster_by_partition, overwrite_folder

FAN_IN = 8


@dataclass(frozen=True)
class CompactedLog:
    """A log that is written one batch at a time and compacted so that reads scan only a few folders.

    Compaction is tiered: every ``FAN_IN`` folders at one level are merged into a single folder at the next
    level, then reused by later batches. A million batches therefore occupy at most fifty folders, and each
    row is rewritten once per level. A batch only overwrites folders that earlier batches no longer need,
    so it is safe to retry after a failure at any point, including during compaction.

    ``combine`` optionally aggregates each folder's rows on write, for example to one row per loan. Files are
    sorted by ``key`` to enable data skipping on selective key lookups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    key: str = "loan_id"

    def write(self, batch: int, rows: DataFrame) -> int:
        """Append the batch with this zero-based ID, or overwrite it if it was the last one written.

        Returns the number of rows written for the batch, as read back by ``rows_of``.
        """
        if self._written() > batch:
            self._note_written(batch)
        row_count = self._store(rows, self._own_folder(batch))
        source_folders = {*self._folders(batch), self._own_folder(batch)}
        target_folders = set(self._folders(batch + 1))
        for compacted_folder in target_folders - source_folders:
            self._store(
                self._read(sorted(source_folders - target_folders)), compacted_folder
            )
        self._note_written(batch + 1)
        return row_count

    def rows_of(self, batch: int) -> DataFrame:
        """Return the rows of the batch that was just written."""
        return self._read([self._own_folder(batch)])

    def partitions(self, batch: int) -> list[tuple[int, ...]]:
        """List the non-empty partitions of the batch that was just written."""
        return Location(self.spark, self._own_folder(batch)).partitions(
            self.partition_by
        )

    def before(self, batch: int) -> DataFrame:
        """Return the rows of all batches before the current one."""
        return self._read(list(self._folders(batch)))

    def is_combined_before(self, batch: int) -> bool:
        """Return whether all earlier batches are stored in at most one folder, making ``combine`` unnecessary."""
        return len(list(self._folders(batch))) <= 1

    def read(self) -> DataFrame:
        """Return the combined rows of all committed batches."""
        return self.combine(self.before(self._written()))

    def _own_folder(self, batch: int) -> str:
        return f"{self.path}/level-0/slot-{batch % FAN_IN}"

    def _folders(self, num_batches: int, level: int = 0) -> Iterator[str]:
        """Yield the folders that hold the first ``num_batches`` batches."""
        if num_batches:
            yield from self._folders(num_batches // FAN_IN, level + 1)
            yield from (
                f"{self.path}/level-{level}/slot-{slot}"
                for slot in range(num_batches % FAN_IN)
            )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        dfs = [
            self.spark.read.schema(self.schema).parquet(folder) for folder in folders
        ]
        return stack(dfs or [create_literal_df(self.spark, self.schema)]).select(
            *self.schema.names
        )

    def _store(self, rows: DataFrame, folder: str) -> int:
        rows = cluster_by_partition(
            self.combine(rows).select(*self.schema.names), self.partition_by
        )
        sorted_rows = rows.sortWithinPartitions(*self.partition_by, self.key)
        _, row_count = write_and_count(
            sorted_rows, lambda df: overwrite_folder(df, folder, self.partition_by)
        )
        return row_count

    def _written(self) -> int:
        commit_file = Location(self.spark, f"{self.path}/batches")
        return int(commit_file.read_text()) if commit_file.exists() else 0

    def _note_written(self, num_batches: int) -> None:
        Location(self.spark, f"{self.path}/batches").replace_text(str(num_batches))
