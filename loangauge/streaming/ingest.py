"""Streaming ingestion of incoming loan files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loangauge.operators.joins import lookup_join
from loangauge.schemas import (
    COUNT,
    ID,
    LOAN_CSV_LINES,
    LOAN_RECORDS,
    TEXT,
    TOTAL,
    build_schema,
)
from loangauge.session import cached, run_in_parallel
from loangauge.sources.csv_lines import (
    accepted_records,
    validate_lines,
    file_audit,
    add_line_numbers,
    rejected_lines,
)
from loangauge.sources.stored import BatchLog
from loangauge.streaming.log import CompactedLog
from loangauge.streaming.running import RunningJob, Trigger, start

AUDIT_SCHEMA = build_schema(
    file_name=TEXT,
    header_ok=BooleanType(),
    line_count=COUNT,
    accepted=COUNT,
    rejected=COUNT,
    skipped=COUNT,
    outstanding_total=TOTAL,
)

# Maps each output table to its schema and the transform that derives it from validated lines.
OUTPUTS = {
    "accepted": (
        build_schema(*build_schema(line_id=ID), *LOAN_RECORDS),
        accepted_records,
    ),
    "quarantine": (build_schema(*LOAN_CSV_LINES, reason=TEXT), rejected_lines),
    "audit": (AUDIT_SCHEMA, file_audit),
}


def ingest_received_files(
    lines: DataFrame, folder: str, trigger: Trigger = None
) -> RunningJob:
    """Append each file's valid records to ``accepted``, its invalid lines to ``quarantine`` and one row to ``audit``.

    ``lines`` are either already numbered, or come from a text source via ``with_file_metadata`` and are assigned
    IDs unique within their ``batch``. A file must arrive complete in one batch, and is skipped once audited.
    Processed file names are tracked in a compacted log, so a batch never has to list the files of the three
    growing output tables. The job's result is the audit table.
    """

    def get_output_log(spark: SparkSession, name: str) -> BatchLog:
        return BatchLog(spark, f"{folder}/{name}", OUTPUTS[name][0])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        processed_log = CompactedLog(
            spark, f"{folder}/taken", build_schema(file_name=TEXT), key="file_name"
        )
        processed_files = processed_log.before(batch_id).withColumn(
            "is_taken", F.lit(True)
        )
        numbered_lines = (
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df)
        )
        new_lines = lookup_join(numbered_lines, processed_files, ["file_name"]).filter(
            F.col("is_taken").isNull()
        )
        with cached(validate_lines(new_lines)) as validated_lines:
            output_dfs = {
                name: transform(validated_lines)
                for name, (_, transform) in OUTPUTS.items()
            }
            writes = (
                partial(get_output_log(spark, name).write, batch_id, df)
                for name, df in output_dfs.items()
            )
            run_in_parallel(
                spark,
                *writes,
                partial(processed_log.write, batch_id, output_dfs["audit"]),
            )

    query = start(lines, folder, process_batch, trigger)
    return RunningJob(
        query, lambda: get_output_log(lines.sparkSession, "audit").read().drop("batch")
    )
