"""Validation jobs that write valid records and quarantine the rest, so nothing is silently dropped."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from loangauge.operators.quality import loan_validation_rules, split_by_rules
from loangauge.session import run_in_parallel
from loangauge.sources.csv_lines import accepted_records, validate_lines, rejected_lines
from loangauge.sources.parquet import publish


class ScreeningResult(NamedTuple):
    """The two output tables, each written to a subfolder named after its field. A rerun overwrites both."""

    accepted: DataFrame
    quarantine: DataFrame


def screen_loans(loans_df: DataFrame, output_folder: str) -> ScreeningResult:
    """Write the loan rows that pass every validation rule, and quarantine the rest with all the rules they fail."""
    return _store(
        ScreeningResult(*split_by_rules(loans_df, loan_validation_rules())),
        output_folder,
    )


def screen_received_lines(lines_df: DataFrame, output_folder: str) -> ScreeningResult:
    """Write the valid records from incoming loan files, and quarantine each invalid line with its rejection reason."""
    validated_df = validate_lines(lines_df)
    return _store(
        ScreeningResult(accepted_records(validated_df), rejected_lines(validated_df)),
        output_folder,
    )


def _store(tables: ScreeningResult, output_folder: str) -> ScreeningResult:
    write_tasks = (
        partial(publish, df, f"{output_folder}/{name}")
        for name, df in tables._asdict().items()
    )
    return ScreeningResult(*run_in_parallel(tables.accepted.sparkSession, *write_tasks))
