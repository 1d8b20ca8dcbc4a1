"""Parquet I/O for input tables and for output tables that are fully overwritten."""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from loangauge import schemas
from loangauge.session import create_literal_df
from loangauge.sources.files import Location

INPUT_SCHEMAS = {
    "loan_portfolio": schemas.LOAN_PORTFOLIO,
    "collections": schemas.COLLECTIONS,
    "loan_agreements": schemas.LOAN_AGREEMENTS,
    "collateral_valuations": schemas.COLLATERAL_VALUATIONS,
    "profit_loss": schemas.PROFIT_LOSS,
    "risk_metrics": schemas.RISK_METRICS,
    "loan_csv_lines": schemas.LOAN_CSV_LINES,
    "loan_tape": schemas.LOAN_TAPE,
    "income_plans": schemas.INCOME_PLANS,
    "plan_ratios": schemas.PLAN_RATIOS,
    "gnpa_anchors": schemas.GNPA_ANCHORS,
    "volume_plans": schemas.VOLUME_PLANS,
}

# Delivery metadata columns, absent from tables without borrower data or restatements.
OPTIONAL_COLUMNS = ("customer_id", "loaded_at", "posted_at")


class MissingColumnError(ValueError):
    """An input table is missing a column, which would otherwise be read as null and produce incorrect results."""


@dataclass(frozen=True)
class ReportingTables:
    """The four source tables for the KPI report."""

    loan_portfolio: DataFrame
    collections: DataFrame
    profit_loss: DataFrame
    risk_metrics: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.loan_portfolio.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        return {
            field.name: getattr(self, field.name) for field in fields(ReportingTables)
        }

    def create_views(self) -> None:
        """Register each table as a temporary view, replacing any existing view of the same name."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)

    def drop_views(self) -> None:
        for name in self.by_name():
            self.spark.catalog.dropTempView(name)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, either a single file or a folder optionally partitioned by year and month.

    Missing ``OPTIONAL_COLUMNS`` are read as null. Any other column missing from any file raises an error.
    """
    path = _validate_input_path(spark, folder, name)
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the input folder, in the order given."""
    return [read_input(spark, folder, name) for name in names]


def stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the folder ``<folder>/<name>.parquet`` as a streaming file source."""
    return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
        _validate_input_path(spark, folder, name)
    )


def read_reporting_tables(spark: SparkSession, folder: str) -> ReportingTables:
    """Read the four reporting tables from the input folder."""
    return ReportingTables(
        *(read_input(spark, folder, field.name) for field in fields(ReportingTables))
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame if it has not been written yet."""
    if not Location(spark, path).exists():
        return create_literal_df(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    Location(rows.sparkSession, path).check_replaceable()
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back. The previous table is preserved if computing ``rows`` fails.

    A replacement is staged in full at ``<path>.standby`` and then copied. The standby copy is retained as a
    fallback for ``read_published`` during the overwrite, and to recover from an interrupted overwrite.
    """
    spark = rows.sparkSession
    standby_path = _standby_path(path)
    Location(spark, path).check_replaceable()
    if not _is_complete(spark, path):
        if not _is_complete(spark, standby_path):
            return overwrite(rows, path)
        overwrite(spark.read.parquet(standby_path), path)
    return overwrite(overwrite(rows, standby_path), path)


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest complete table published at ``path``, or return an empty DataFrame if there never was one."""
    for candidate_path in (path, _standby_path(path)):
        if _is_complete(spark, candidate_path):
            return spark.read.schema(schema).parquet(candidate_path)
    return create_literal_df(spark, schema)


def _standby_path(path: str) -> str:
    return f"{path.rstrip('/')}.standby"


def _is_complete(spark: SparkSession, path: str) -> bool:
    return Location(spark, f"{path}/_SUCCESS").exists()


def _validate_input_path(spark: SparkSession, folder: str, name: str) -> str:
    path = f"{folder}/{name}.parquet"
    table = Location(spark, path)
    if stored_columns := table.parquet_columns():
        partition_cols, data_cols = stored_columns
        exempt_cols = {*map(str.lower, partition_cols), *OPTIONAL_COLUMNS}
        required = [
            field for field in INPUT_SCHEMAS[name] if field.name not in exempt_cols
        ]
        _require_columns(required, path, data_cols)
        for file in (
            () if table.is_file() else _find_files_to_validate(spark, path, required)
        ):
            _require_columns(required, file, Location(spark, file).parquet_columns()[1])
    return path


def _require_columns(
    required: list[StructField], path: str, columns: list[str]
) -> None:
    if missing := [
        field.name for field in required if field.name not in map(str.lower, columns)
    ]:
        raise MissingColumnError(f"{path} lacks the column {', '.join(missing)}")


def _find_files_to_validate(
    spark: SparkSession, path: str, required: list[StructField]
) -> Iterator[str]:
    """Find files that may be missing a required column, using one distributed pass over their footers.

    Missing columns default to an extreme sentinel value, which the query filters on. For files with all
    columns, the footer statistics exclude the sentinel, so predicate pushdown skips their rows.
    """
    sentinels = {field.name: _sentinel_value(field.dataType) for field in required}
    fields_with_defaults = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in required
    ]
    df = spark.read.schema(StructType(fields_with_defaults)).parquet(path)
    matched_df = df.filter(
        " OR ".join(f"{name} = {sentinel}" for name, sentinel in sentinels.items())
    )
    return (
        unquote(file)
        for (file,) in matched_df.select("_metadata.file_path")
        .distinct()
        .toLocalIterator()
    )


def _sentinel_value(kind: DataType) -> str:
    if isinstance(kind, DecimalType):
        return f"-{'9' * (kind.precision - kind.scale)}.{'9' * kind.scale}"
    return {
        schemas.INT: str(-(2**31)),
        schemas.ID: str(-(2**63)),
        schemas.TEXT: "'\U0010ffff'",
    }[kind]
