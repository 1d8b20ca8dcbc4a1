"""Line-level validation of loan files received from other lenders.

Spark's CSV reader is lenient: it drops excess decimals, strips thousands separators and tolerates stray
quotes. Incoming data must not be silently coerced, so this module validates every line explicitly.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loangauge.functions.lending import sum_balance
from loangauge.operators.joins import lookup_join
from loangauge.schemas import LOAN_CSV_LINES, LOAN_RECORDS, TOTAL
from loangauge.session import materialize

HEADER = ",".join(LOAN_RECORDS.names)

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTION_REASONS = ("header", "shape", "type", "key")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Captures a field's content without any enclosing quotes. Assumes the field is well formed.
FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'
INTEGER_PATTERN = r"-?[0-9]++"
TIMESTAMP_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?"

# These columns must be non-null when they are part of the table's schema.
KEY_COLUMNS = ("loan_id", "unit_id", "year", "month")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the files at ``path``, numbered from 1 within each file."""
    return add_line_numbers(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and block start offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw_line"),
    )


def add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_metadata``, which must still be in read order.

    Large files are read in blocks by many tasks. Only the per-block line counts are sorted, not the lines.
    """
    block_keys = ["file_name", "block_start"]
    lines = materialize(
        raw_lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    block_stats = lines.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - F.col("last_id")).alias("offset")
    )
    numbered_lines = lookup_join(lines, offsets, block_keys).withColumn(
        "line_no", (F.col("line_id") + F.col("offset")).cast("int")
    )
    return numbered_lines.select(*LOAN_CSV_LINES.names)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the typed loan columns to every line.

    A line is accepted, skipped (blank or a valid header), or rejected with the first check it fails:
    ``header`` (missing or incorrect file header), ``shape`` (not twelve correctly quoted fields),
    ``type`` (a number that does not fit its data type) or ``key`` (a null key column or invalid month).
    """
    line = F.col("raw_line")
    valid_header_files = (
        lines.filter((F.col("line_no") == 1) & (line == HEADER))
        .select("file_name")
        .distinct()
    )
    flagged_lines = lookup_join(
        lines, valid_header_files.withColumn("header_ok", F.lit(True)), ["file_name"]
    )
    parsed_lines = parse_records(flagged_lines, LOAN_RECORDS)
    verdict = (
        F.when(F.col("header_ok").isNull(), "header")
        .when(line.isNull() | line.isin("", HEADER), SKIPPED)
        .otherwise(F.coalesce("fault", F.lit(ACCEPTED)))
    )
    # The explode blocks predicate pushdown, which would split the line again for every field.
    exploded_verdict = F.explode(F.array(verdict))
    return parsed_lines.select(
        *LOAN_CSV_LINES.names, exploded_verdict.alias("verdict"), *LOAN_RECORDS.names
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a ``fault`` column: ``shape``, ``type``, ``key`` or null."""
    line = F.col("raw_line")
    split_lines = lines.withColumn(
        "fields",
        F.when(
            line.rlike(_record_pattern(map(_field_pattern, schema))),
            _split_fields(line),
        ),
    )
    parsed_lines = split_lines.selectExpr(
        "*", *(_cast_field_sql(index, field) for index, field in enumerate(schema))
    )
    cast_failed_sql = " OR ".join(
        f"({field.name} IS NULL AND get(fields, {index}) != '')"
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    )
    null_key_sql = " OR ".join(
        f"{name} IS NULL" for name in KEY_COLUMNS if name in schema.names
    )
    rejection_reason = (
        F.when(
            F.col("fields").isNull(),
            F.when(
                line.rlike(_record_pattern(FIELD_PATTERN for _ in schema)), "type"
            ).otherwise("shape"),
        )
        .when(F.expr(cast_failed_sql), "type")
        .when(F.expr(null_key_sql) | ~F.col("month").between(1, 12), "key")
    )
    return parsed_lines.withColumn("fault", rejection_reason)


def accepted_records(checked: DataFrame) -> DataFrame:
    """Return the accepted records with their typed columns and ``line_id``."""
    return checked.filter(F.col("verdict") == ACCEPTED).select(
        "line_id", *LOAN_RECORDS.names
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their rejection ``reason``."""
    rejected = checked.filter(F.col("verdict").isin(*REJECTION_REASONS))
    return rejected.select(*LOAN_CSV_LINES.names, F.col("verdict").alias("reason"))


def file_audit(checked: DataFrame) -> DataFrame:
    """Return one row per file with its header status, line counts by outcome and accepted balance."""
    verdict = F.col("verdict")
    return checked.groupBy("file_name").agg(
        F.bool_and(verdict != "header").alias("header_ok"),
        F.count("*").alias("line_count"),
        F.count_if(verdict == ACCEPTED).alias("accepted"),
        F.count_if(verdict.isin(*REJECTION_REASONS)).alias("rejected"),
        F.count_if(verdict == SKIPPED).alias("skipped"),
        sum_balance(verdict == ACCEPTED).cast(TOTAL).alias("outstanding_total"),
    )


def _record_pattern(field_patterns: Iterable[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _field_pattern(field: StructField) -> str:
    """Return the regex for a field's data type. Numbers and timestamps may be quoted or empty."""
    if isinstance(field.dataType, StringType):
        return FIELD_PATTERN
    value_pattern = (
        TIMESTAMP_PATTERN
        if isinstance(field.dataType, TimestampNTZType)
        else INTEGER_PATTERN
    )
    if isinstance(field.dataType, DecimalType):
        value_pattern += rf"(?:\.[0-9]{{1,{field.dataType.scale}}})?"
    return f'(?:{value_pattern}|"{value_pattern}"|""|)'


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into fields and strip enclosing quotes. Most lines need only a plain split."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{FIELD_CONTENT_PATTERN},"), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def _cast_field_sql(index: int, field: StructField) -> str:
    """Build SQL that casts a well-formed field to its type, yielding null if it is empty or out of range.

    Keep the expression short: Spark generates one method for all fields, and the JVM won't JIT-compile it if too large.
    """
    raw_sql = f"get(fields, {index})"
    value_sql = (
        f"""replace({raw_sql}, '""', '"')"""
        if isinstance(field.dataType, StringType)
        else raw_sql
    )
    return f"try_cast(if({raw_sql} = '', NULL, {value_sql}) AS {field.dataType.simpleString()}) AS {field.name}"
