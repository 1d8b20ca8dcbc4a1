"""Credit bureau submissions: one JSON Lines folder per year, with a borrower's loans nested in each record.

Each record has an array of loans, and each loan has an ordered array of months. Schema version 2 adds the monthly
amount collected. Nulls are written explicitly to distinguish them from fields that a schema version does not define.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loangauge.schemas import ID, INT, MONEY, TEXT, TOTAL, build_schema

MONTH_SCHEMA_V1 = build_schema(
    month=INT, status=TEXT, outstanding_amount=MONEY, dpd_bucket=INT
)
MONTH_SCHEMAS_BY_VERSION = {
    1: MONTH_SCHEMA_V1,
    2: build_schema(*MONTH_SCHEMA_V1, amount_collected=TOTAL),
}
LATEST_SCHEMA_VERSION = max(MONTH_SCHEMAS_BY_VERSION)

HEADER_SCHEMA = build_schema(customer_id=ID, year=INT, part_no=INT, schema_version=INT)
SUBMISSION_SCHEMA = build_schema(
    *HEADER_SCHEMA,
    loans=ArrayType(
        build_schema(
            loan_id=ID,
            months=ArrayType(MONTH_SCHEMAS_BY_VERSION[LATEST_SCHEMA_VERSION]),
        )
    )
)


def write_submissions(records: DataFrame, path: str) -> None:
    """Write ``SUBMISSION_SCHEMA`` records to new ``<path>/submission=<year>`` folders, each in its own schema version."""

    def serialize_record(month_schema: StructType) -> Column:
        def project_loan(loan: Column) -> Column:
            return loan.withField("months", F.transform(loan.months, project_month))

        def project_month(month: Column) -> Column:
            return F.struct(*(month[name].alias(name) for name in month_schema.names))

        record = F.struct(
            *HEADER_SCHEMA.names, F.transform("loans", project_loan).alias("loans")
        )
        return F.to_json(record, {"ignoreNullFields": "false"})

    version_cases = (
        F.when(F.col("schema_version") == version, serialize_record(schema))
        for version, schema in MONTH_SCHEMAS_BY_VERSION.items()
    )
    json_line = F.coalesce(*version_cases, _unknown_version_error(F.lit(path))).alias(
        "line"
    )
    records.select(F.col("year").alias("submission"), json_line).write.partitionBy(
        "submission"
    ).text(path)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read one submission, or a folder of submissions, using ``SUBMISSION_SCHEMA``.

    Fields missing from a record's schema version are null. Malformed records fail the query, as do records
    with an unknown version, since their fields cannot be interpreted safely.
    """
    records = spark.read.schema(SUBMISSION_SCHEMA).json(
        path, mode="FAILFAST", encoding="UTF-8", lineSep="\n"
    )
    is_known_version = F.col("schema_version").isin(*MONTH_SCHEMAS_BY_VERSION)
    return records.filter(
        is_known_version | _unknown_version_error(F.col("_metadata.file_path")).isNull()
    ).select(*SUBMISSION_SCHEMA.names)


def flatten_submissions(records: DataFrame) -> DataFrame:
    """Flatten submissions to one row per loan and month, keeping each record's header columns."""
    return records.select(*HEADER_SCHEMA.names, F.inline("loans")).select(
        *HEADER_SCHEMA.names, "loan_id", F.inline("months")
    )


def _unknown_version_error(path_col: Column) -> Column:
    return F.raise_error(
        F.format_string(
            "%s has a record of the unknown schema version %s",
            path_col,
            "schema_version",
        )
    )
