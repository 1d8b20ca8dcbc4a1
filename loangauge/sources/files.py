"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Matches everything a completed or interrupted Spark write leaves in an unpartitioned table's folder.
SPARK_OUTPUT_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,.spark-staging-*,__magic*}"


class Location:
    """A file or folder on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use by other machines and libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically create or replace a small file, so readers never see a partial write."""
        temp_file = Location(self._spark, f"{self._path.toString()}.draft")
        temp_file.write_text(text)
        temp_file.publish_as(self._path.toString())

    def read_text(self) -> str:
        """Return the contents of a small file."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def parquet_columns(self) -> tuple[list[str], list[str]] | None:
        """Return the table's partition columns and the columns of one data file, or None if it has no files.

        Reading the footer directly avoids the Spark job that schema inference would trigger.
        """
        parquet = self._gateway.jvm.org.apache.parquet.hadoop
        pending_dirs = [(self._path, [])] * self.exists()
        while pending_dirs:
            folder, partition_cols = pending_dirs.pop()
            for entry in self._system.listStatus(folder):
                name, is_partition, _ = entry.getPath().getName().partition("=")
                if name.startswith(("_", ".")):
                    continue
                if entry.isDirectory():
                    pending_dirs.append(
                        (
                            entry.getPath(),
                            [*partition_cols, name] if is_partition else partition_cols,
                        )
                    )
                    continue
                schema = (
                    parquet.ParquetFileReader.readFooter(self._settings, entry)
                    .getFileMetaData()
                    .getSchema()
                )
                return partition_cols, list(
                    map(schema.getFieldName, range(schema.getFieldCount()))
                )
        return None

    def find(self, pattern: str) -> list[str]:
        """Return the paths in this folder that match a glob pattern."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def check_replaceable(self) -> None:
        """Raise if the path holds anything other than previous Spark output, since an overwrite would delete it."""
        if self.is_file() or len(self._matches("*")) > len(
            self._matches(SPARK_OUTPUT_GLOB)
        ):
            raise FileExistsError(
                f"{self._path.toString()} is not the output of an earlier run; choose another path"
            )

    def partitions(self, columns: Sequence[str]) -> list[tuple[int, ...]]:
        """Parse integer partition values from the folder names, without running a Spark job."""
        folders = self.find("/".join(f"{name}=*" for name in columns))
        return [
            tuple(int(part.split("=")[1]) for part in path.split("/")[-len(columns) :])
            for path in folders
        ]

    def publish_as(self, target: str) -> None:
        """Atomically rename this completed file to ``target``, overwriting any existing file."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(
            self._path, self._system.makeQualified(self._hadoop.Path(target)), options
        )

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._hadoop.Path(self._path, pattern)) or []


class Scratch(Location):
    """A uniquely named temporary folder under ``parent`` that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = posixpath.join(parent, f"scratch-{uuid.uuid4().hex}")
        super().__init__(spark, self.path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._path, True)
