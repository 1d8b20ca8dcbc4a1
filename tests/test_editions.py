"""Tests for jobs that publish multiple tables atomically: outputs, interruptions and reruns."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loangauge.jobs.bureau import export_to_bureau, exported_months
from loangauge.jobs.income import recognise_income
from loangauge.jobs.managed_book import consolidate_book
from loangauge.sources.csv_lines import HEADER
from loangauge.sources.editions import Edition, get_current_edition
from loangauge.sources.parquet import ReportingTables, read_inputs
from loangauge.sources.submissions import read_submissions
from tests.support import (
    VALID_CSV_LINE,
    make_file_lines,
    loan,
    loan_table,
    posting,
    measure_rows_read,
    table,
    values,
    write_tables,
)

# Per job: entry point, input tables other than loans, last table written, and a reader for its loan-month output.
JOB_CASES = {
    "bureau": (export_to_bureau, ["collections"], "report", exported_months),
    "book": (
        consolidate_book,
        ["loan_tape", "loan_csv_lines"],
        "report",
        lambda edition: edition.read("book"),
    ),
    "income": (
        lambda *args: recognise_income(ReportingTables(*args[:-1]), args[-1]),
        ["collections", "profit_loss", "risk_metrics"],
        "reconciliation",
        lambda edition: edition.read("ledger"),
    ),
}


def read_submitted_records(edition, year):
    files = Path(edition.path, "submissions", f"submission={year}").glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("name", JOB_CASES)
def test_interrupted_job_preserves_published_output_and_rerun_replaces_it(
    spark, tmp_path, monkeypatch, name
):
    job, extra_inputs, last_table, read_loan_months = JOB_CASES[name]
    original_write = Edition.write

    def run_job(*loans):
        job(
            loan_table(spark, loans),
            *(table(spark, input_name, []) for input_name in extra_inputs),
            str(tmp_path),
        )

    def read_published_loan_ids():
        return sorted(
            values(
                read_loan_months(get_current_edition(spark, str(tmp_path))), "loan_id"
            )
        )

    def interrupt_last_write(edition, table_name, *args):
        if table_name == last_table:
            raise KeyboardInterrupt
        return original_write(edition, table_name, *args)

    with pytest.raises(FileNotFoundError):
        read_published_loan_ids()
    run_job(loan(1, "2023-01"), loan(2, "2024-01"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Edition, "write", interrupt_last_write)
        run_job(loan(3, "2024-01"))
    assert read_published_loan_ids() == [1, 2]
    run_job(loan(3, "2024-01"))
    assert read_published_loan_ids() == [3]


@pytest.mark.usefixtures("many_partitions")
def test_submissions_are_nested_versioned_and_split_into_parts(spark, tmp_path):
    special_char_status = ' "é \n😀\\ '
    loans = [
        loan(1, "2023-12", None, "", None, customer_id=5),
        loan(1, "2024-03", 7, special_char_status, customer_id=None),
        loan(1, "2024-02", 8, customer_id=6),
        loan(1, "2024-01", 9, customer_id=5),
        loan(2, "2024-01", customer_id=None),
        *(loan(loan_id, "2023-05", customer_id=9) for loan_id in range(1250, 1000, -1)),
    ]
    postings = table(
        spark,
        "collections",
        [posting(1, period, 0, 2.5) for period in ("2023-12", "2024-02", "2024-02")],
    )
    edition = export_to_bureau(loan_table(spark, loans), postings, str(tmp_path))

    def make_month_record(month, status, balance, dpd=0, **extra_fields):
        return {
            "month": month,
            "status": status,
            "outstanding_amount": balance,
            "dpd_bucket": dpd,
            **extra_fields,
        }

    months = [
        make_month_record(1, "Active", 9, amount_collected=0),
        make_month_record(2, "Active", 8, amount_collected=2.5),
        make_month_record(3, special_char_status, 7, amount_collected=0),
    ]
    header_fields = {"customer_id": 6, "year": 2024, "part_no": 1, "schema_version": 2}
    assert read_submitted_records(edition, 2024) == [
        header_fields | {"loans": [{"loan_id": 1, "months": months}]}
    ]
    single_record, *split_records = sorted(
        read_submitted_records(edition, 2023),
        key=lambda record: (record["customer_id"], record["part_no"]),
    )
    assert (single_record["schema_version"], single_record["loans"]) == (
        1,
        [{"loan_id": 1, "months": [make_month_record(12, "", None, None)]}],
    )
    loan_ids_by_part = [
        [entry["loan_id"] for entry in record["loans"]] for record in split_records
    ]
    assert loan_ids_by_part == [
        list(range(1001, 1101)),
        list(range(1101, 1201)),
        list(range(1201, 1251)),
    ]
    assert values(edition.read("set_aside"), "loan_id", "year", "month") == [
        (2, 2024, 1)
    ]
    assert sorted(values(edition.read("report"))) == [
        (2023, 1, 4, 251, 251),
        (2024, 2, 1, 1, 3),
    ]


def test_export_scans_loans_once(spark, tmp_path):
    loans = [
        loan(n, f"{year}-01", customer_id=n % 5)
        for n in range(250)
        for year in (2023, 2024)
    ]
    folder = write_tables(
        tmp_path,
        {"loan_portfolio": loans, "collections": [posting(1, "2024-01", 1, 1)]},
    )
    tables = read_inputs(spark, folder, "loan_portfolio", "collections")
    edition, rows_read = measure_rows_read(
        spark, lambda: export_to_bureau(*tables, str(tmp_path / "bureau"))
    )
    assert sorted(values(edition.read("report"))) == [
        (2023, 1, 5, 250, 250),
        (2024, 2, 5, 250, 250),
    ]
    assert len(loans) < rows_read < 1.1 * len(loans)


def test_fully_quarantined_year_still_counts_as_latest(spark, tmp_path):
    null_customer_rows = [
        loan(2, period, customer_id=None) for period in ("2022-03", "2024-01")
    ]
    loans = loan_table(
        spark,
        [loan(1, "2023-12"), loan(None, "2023-05", customer_id=1), *null_customer_rows]
        * 2,
    )
    postings = table(
        spark,
        "collections",
        [posting(2, "2022-03", None, 3), posting(None, "2023-05", 1, 1)] * 2,
    )
    edition = export_to_bureau(loans, postings, str(tmp_path))
    assert values(exported_months(edition), "loan_id", "year", "schema_version") == [
        (None, 2023, 1),
        (1, 2023, 1),
    ]
    assert sorted(values(edition.read("set_aside"), "year", "amount_collected")) == [
        (2022, 3),
        (2024, 0),
    ]
    assert (
        values(export_to_bureau(loans.limit(0), postings, str(tmp_path)).read("report"))
        == []
    )


@pytest.mark.parametrize(
    "line",
    ['{"schema_version": 3}', '{"year": 2024}', '{"schema_version": 1, "loans": 5}'],
)
def test_read_submissions_rejects_invalid_records(spark, tmp_path, line):
    # These synthetic records are intentionally invalid.
    (tmp_path / "submission.json").write_text(line)
    with pytest.raises((PySparkException, Py4JJavaError), match="submission.json"):
        read_submissions(spark, str(tmp_path)).collect()


def test_same_loan_id_is_not_deduplicated_across_sources(spark, tmp_path):
    own_loans = loan_table(
        spark,
        [
            loan(7, "2024-01", 1),
            loan(7, "2024-01", 100, loaded_at=datetime(2024, 5, 1)),
        ],
    )
    tape = table(
        spark,
        "loan_tape",
        [loan(7, "2024-01", status="NPA", dpd=90, outstanding_factor=0.2)],
    )
    # The "junk" line is intentionally malformed and should be rejected.
    lines = make_file_lines(
        "a.csv",
        HEADER,
        VALID_CSV_LINE,
        VALID_CSV_LINE.replace("9.25", "500")[:-1] + "30",
        "junk",
    )
    edition = consolidate_book(
        own_loans, tape, table(spark, "loan_csv_lines", lines), str(tmp_path)
    )
    assert sorted(values(edition.read("kpis").drop("year", "month"))) == [
        ("all", 3, 3, 8, 25, 87.5, 25, 25),
        ("own", 1, 1, 1, 0, 0, 0, 0),
        ("partner", 1, 1, 5, 0, 100, 0, 0),
        ("purchased", 1, 1, 2, 100, 100, 100, 100),
    ]
    assert edition.read("book").columns == [*HEADER.split(","), "source"]
    assert sorted(values(edition.read("report"))) == [
        ("own", 1, 0),
        ("partner", 1, 1),
        ("purchased", 1, 0),
    ]
