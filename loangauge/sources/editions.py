"""Versioned multi-table outputs that are published atomically.

Each run writes its tables once to a new subfolder, called an edition. After all tables are complete, the
``CURRENT`` pointer file is switched to that edition with an atomic rename. Readers therefore see a consistent
snapshot of a single run, interrupted runs have no effect, and in-flight reads are unaffected. Previous editions
are retained as a history of published results.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loangauge.sources.files import Location
from loangauge.sources.parquet import read_table_or_empty
from loangauge.sources.stored import cluster_by_partition

POINTER_FILE = "CURRENT"


@dataclass(frozen=True)
class Edition:
    """The output tables of one run, each stored in a subfolder named after the table."""

    spark: SparkSession
    path: str

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back. The schema is saved too, as an empty table may have no data files."""
        cluster_by_partition(df, partition_by).write.partitionBy(*partition_by).parquet(
            f"{self.path}/{name}"
        )
        self._columns(name).write_text(df.schema.toNullable().toDDL())
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return read_table_or_empty(
            self.spark,
            f"{self.path}/{name}",
            StructType.fromDDL(self._columns(name).read_text()),
        )

    def _columns(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}/_columns")


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[Edition]:
    """Yield an empty edition in ``folder`` and make it current if the block exits without an error."""
    edition_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    yield Edition(spark, f"{folder}/{edition_id}")
    Location(spark, f"{folder}/{POINTER_FILE}").replace_text(edition_id)


def get_current_edition(spark: SparkSession, folder: str) -> Edition:
    """Return the edition of the last successful run."""
    pointer = Location(spark, f"{folder}/{POINTER_FILE}")
    if not pointer.exists():
        raise FileNotFoundError(f"No run has finished in {folder}")
    return Edition(spark, f"{folder}/{pointer.read_text()}")
