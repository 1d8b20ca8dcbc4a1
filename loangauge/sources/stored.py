"""Incrementally updated Parquet tables that stay consistent if a run is interrupted.

Each table supports only one writer at a time.
"""

import json
import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loangauge.operators.joins import split_by_bloom_filter
from loangauge.operators.spreading import tasks_for
from loangauge.schemas import INT, TEXT, build_schema
from loangauge.session import create_literal_df
from loangauge.sources.files import Location
from loangauge.sources.parquet import read_table_or_empty


def partition_filter(
    columns: Sequence[str], partitions: Iterable[Sequence[int]]
) -> Column:
    """Build a partition pruning predicate that matches the given partition values."""
    *parent_cols, leaf_col = columns
    leaf_values_by_prefix: dict[tuple[int, ...], list[int]] = {}
    for *prefix, value in partitions:
        leaf_values_by_prefix.setdefault(tuple(prefix), []).append(value)
    predicates = (
        reduce(
            operator.and_,
            (F.col(name) == value for name, value in zip(parent_cols, prefix)),
            F.col(leaf_col).isin(values),
        )
        for prefix, values in leaf_values_by_prefix.items()
    )
    return reduce(operator.or_, predicates, F.lit(False))


def cluster_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid one file per task per partition. Large partitions may be split."""
    return rows.hint("rebalance", *map(F.col, partition_by)) if partition_by else rows


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    kept: DataFrame | None = None,
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving all other partitions untouched.

    ``kept`` holds rows retained from existing partitions. They are already clustered and are written without a shuffle.
    """
    rows = cluster_by_partition(rows, partition_by)
    writer = (rows if kept is None else rows.unionByName(kept)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def overwrite_folder(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite a log folder, including all of its partitions, with ``rows``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def validate_name(name: str | int) -> str:
    """Validate that ``name`` is a safe path segment and return it as a string."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(name)):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return str(name)


@dataclass(frozen=True)
class BatchLog:
    """A table that stores each named batch in its own subfolder, making batch writes idempotent."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, batch: str | int, rows: DataFrame) -> None:
        rows = cluster_by_partition(rows.select(*self.schema.names), self.partition_by)
        overwrite_folder(rows, self._folder(batch), self.partition_by)

    def read(self) -> DataFrame:
        """Read all rows, with the batch name in the ``batch`` column."""
        return read_table_or_empty(
            self.spark, self.path, build_schema(*self.schema, batch=TEXT)
        )

    def read_partitions(self, partitions: Sequence[Sequence[int]]) -> DataFrame:
        """Read the given existing ``partitions`` across all batches, without listing files in other partitions."""
        schema = build_schema(*self.schema, batch=TEXT)
        if not partitions:
            return create_literal_df(self.spark, schema)
        partition_paths = (
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in partitions
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch=*/{subpath}" for subpath in partition_paths)
        ).select(*schema.names)

    def partitions(self, batch: str | int) -> list[tuple[int, ...]]:
        """List the partitions that contain rows from the given batch."""
        return Location(self.spark, self._folder(batch)).partitions(self.partition_by)

    def _folder(self, batch: str | int) -> str:
        return f"{self.path}/batch={validate_name(batch)}"


@dataclass(frozen=True)
class MergedTable:
    """A partitioned table in ``folder`` that supports atomic upserts.

    ``combine`` reduces existing and new rows to one row per key. Duplicate rows must not change its result,
    so that merges are idempotent. If ``key`` columns are given, a large table combines only the existing rows
    that may match a change, and copies the rest without a shuffle.

    Each partition has two slots, and ``manifest.json`` records which one is active. A merge writes each
    affected partition once, to its inactive slot, and then commits by replacing the manifest with an atomic
    rename. Always read the table through ``read``, which selects the active slots.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._read(self._slots())

    def merge(self, changes: DataFrame) -> None:
        """Merge ``changes``, reading and rewriting only the affected partitions."""
        active_slots = self._slots()
        affected_partitions = list(
            map(tuple, changes.select(*self.partition_by).distinct().collect())
        )
        existing_df = self._read(
            {
                partition: active_slots[partition]
                for partition in affected_partitions
                if partition in active_slots
            }
        )
        target_slots = {
            partition: 1 - active_slots.get(partition, 1)
            for partition in affected_partitions
        }
        slot_col = partition_filter(
            self.partition_by, filter(target_slots.get, target_slots)
        ).cast("int")
        unchanged_df = None
        if self.key and tasks_for(existing_df):
            late_changes = changes.filter(
                partition_filter(self.partition_by, active_slots)
            )
            # Cast keys to the table's types, since equal numbers of different types hash differently.
            changed_keys = late_changes.select(
                *(F.col(name).cast(self.schema[name].dataType) for name in self.key)
            )
            existing_df, unmatched_df = split_by_bloom_filter(
                existing_df, changed_keys, *self.key
            )
            unchanged_df = unmatched_df.withColumn("slot", slot_col)
        merged_df = self.combine(existing_df.unionByName(changes)).withColumn(
            "slot", slot_col
        )
        replace_partitions(
            merged_df,
            f"{self.folder}/slots",
            ["slot", *self.partition_by],
            unchanged_df,
        )
        self._manifest.replace_text(
            json.dumps(sorted((active_slots | target_slots).items()))
        )

    @property
    def _manifest(self) -> Location:
        return Location(self.spark, f"{self.folder}/manifest.json")

    def _slots(self) -> dict[tuple[int, ...], int]:
        entries = (
            json.loads(self._manifest.read_text()) if self._manifest.exists() else []
        )
        return {tuple(partition): slot for partition, slot in entries}

    def _read(self, slots: Mapping[tuple[int, ...], int]) -> DataFrame:
        is_active = partition_filter(
            ["slot", *self.partition_by],
            ((slot, *partition) for partition, slot in slots.items()),
        )
        all_slots_df = read_table_or_empty(
            self.spark, f"{self.folder}/slots", build_schema(*self.schema, slot=INT)
        )
        return all_slots_df.filter(is_active).drop("slot")
