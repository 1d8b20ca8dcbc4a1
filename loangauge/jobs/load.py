"""Strictly validate and load the report's four CSV input tables."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loangauge import schemas
from loangauge.operators.derivations import company_profit_loss, company_risk_metrics
from loangauge.session import (
    write_and_count,
    summarize_error,
    run_in_parallel,
    materialize,
)
from loangauge.sources.csv_records import MalformedCsvError, read_csv_strict
from loangauge.sources.csv_tables import read_header
from loangauge.sources.files import Location
from loangauge.sources.parquet import ReportingTables, publish

log = logging.getLogger(__name__)

# Accepted schemas for each table: with or without ingestion metadata, at company or planning-unit level.
TABLE_SCHEMAS = {
    "loan_portfolio": (schemas.LOAN_PORTFOLIO, schemas.LOAN_RECORDS),
    "collections": (schemas.COLLECTIONS, schemas.COLLECTION_RECORDS),
    "profit_loss": (schemas.PROFIT_LOSS, schemas.UNIT_PROFIT_LOSS),
    "risk_metrics": (schemas.RISK_METRICS, schemas.UNIT_RISK_METRICS),
}
CONSOLIDATIONS = {
    "profit_loss": company_profit_loss,
    "risk_metrics": company_risk_metrics,
}


def load_tables(
    spark: SparkSession, csv_folder: str, parquet_folder: str
) -> ReportingTables:
    """Convert the four ``<name>.csv`` tables to Parquet in ``parquet_folder`` and register them as views.

    Each table is fully parsed once, so a malformed value fails the load even if no query reads it,
    and queries scan columnar data instead of text. Tables at planning-unit level, as written by the
    preparation job, are aggregated to company level.
    """
    paths = {name: f"{csv_folder}/{name}.csv" for name in TABLE_SCHEMAS}
    missing_paths = [
        path for path in paths.values() if not Location(spark, path).exists()
    ]
    if missing_paths:
        raise FileNotFoundError(f"Missing table: {', '.join(missing_paths)}")

    def load_table(name: str) -> DataFrame:
        try:
            loaded_df, row_count = write_and_count(
                _read(spark, name, paths[name]),
                partial(publish, path=f"{parquet_folder}/{name}.parquet"),
            )
        except (Py4JJavaError, PySparkException) as error:
            raise MalformedCsvError(
                f"Could not load {paths[name]}: {summarize_error(error)}"
            ) from error
        log.info("Loaded %s: %d rows", name, row_count)
        return loaded_df

    tables = ReportingTables(
        **dict(
            zip(
                paths,
                run_in_parallel(spark, *(partial(load_table, name) for name in paths)),
            )
        )
    )
    tables.create_views()
    return tables


def _read(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    if Location(spark, f"{path}/_temporary").exists():
        raise MalformedCsvError(
            f"{path} is still being written, or its writer was stopped"
        )
    header = read_header(spark, path)
    schema = next(
        (schema for schema in TABLE_SCHEMAS[table_name] if schema.names == header), None
    )
    if schema is None:
        raise MalformedCsvError(
            f"{path} has the header {header}, where {TABLE_SCHEMAS[table_name][0].names} is expected"
        )
    df = read_csv_strict(spark, path, schema)
    return CONSOLIDATIONS[table_name](materialize(df)) if "unit_id" in header else df
