"""Read and write CSV tables that round-trip losslessly through Spark and other tools."""

import csv
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loangauge.session import run_in_parallel
from loangauge.sources.files import Location

log = logging.getLogger(__name__)

# Quotes inside a field are doubled, as in RFC 4180; backslash is not an escape character.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Most readers cannot split multiline CSV files, so cap the file size to limit the work per task.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite the folder ``path`` with CSV files, each with a header, and return the row count.

    Nulls and empty strings are both written as empty fields. All other values are written unchanged.
    """
    Location(rows.sparkSession, path).check_replaceable()
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write.mode(
        "overwrite"
    )
    writer.options(
        **CSV_OPTIONS,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(
        path,
        header=True,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Write each table to ``<folder>/<name>.csv`` and return the row counts."""
    write_tasks = (
        partial(write_csv, df, f"{folder}/{name}.csv") for name, df in tables.items()
    )
    return dict(zip(tables, run_in_parallel(spark, *write_tasks)))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv``. Use ``csv_records.read_csv_strict`` for external files."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, unescapedQuoteHandling="RAISE_ERROR"
    )
    return reader.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", multiLine=True
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV, overwriting any previous export, and return a DataFrame over the written files."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of one of the table's files."""
    first_row = spark.read.text(path).first()
    return (
        next(csv.reader([first_row.value.removeprefix(BYTE_ORDER_MARK)]))
        if first_row
        else []
    )
