"""End-to-end tests for the CLI commands."""

import json
from datetime import datetime

import pytest

from loangauge.cli import main
from loangauge.jobs.deliveries import get_loan_book_table
from loangauge.plans import get_named_plans
from loangauge.sources.csv_lines import HEADER
from tests.support import (
    VALID_CSV_LINE,
    write_stream_file,
    loan,
    run_sql,
    arrow_to_tuples,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_report_and_query_read_prepared_tables(small_folder, tmp_path, caplog, capsys):
    csv_dir = tmp_path / "new" / "csv"
    report_path = tmp_path / "kpis.json"
    sql_path = tmp_path / "loan_count.sql"
    for _ in range(2):
        assert run("prepare", "--input", small_folder, "--output", csv_dir) == 0
    sql_path.write_text("SELECT count(*) AS loans FROM loan_portfolio")
    report_args = (
        "--company",
        "Made-up Lender",
        "--data-range",
        "2022 to 2024",
        "--year",
        2023,
    )
    assert (
        run(
            "report",
            "--input",
            csv_dir,
            "--output",
            report_path,
            *report_args,
            "--sql",
            sql_path,
        )
        == 0
    )

    report = json.loads(report_path.read_text(encoding="utf-8"))
    ((loan_count,),) = arrow_to_tuples(
        run_sql(small_folder, "SELECT count(*) FROM loan_tape")
    )
    assert report["timeseries"]["loan_count"] == [{"loans": loan_count}]
    assert f"Loaded loan_portfolio: {loan_count} rows" in caplog.text
    assert (
        len(report["timeseries"]["cost_to_income"])
        == len(report["timeseries"]["pcr"])
        == 36
    )
    assert report["summaries"]["col_by_product_2023"]

    run("load", "--input", csv_dir, "--output", tmp_path / "loaded")
    assert "cost_of_funds" in capsys.readouterr().out
    run("query", "nim", "--input", tmp_path / "loaded")
    assert capsys.readouterr().out.count("2024-12") == 1


def test_failed_kpi_returns_nonzero_exit_code(spark, small_folder, tmp_path):
    (tmp_path / "typo.sql").write_text("SELECT loan_idd FROM loan_portfolio")
    kpi_args = "--sql", tmp_path / "typo.sql", "--only", "typo", "pcr"
    assert (
        run("batch", "--input", small_folder, "--output", tmp_path / "kpis", *kpi_args)
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "kpis" / "pcr")).count() > 0


def test_lists_prints_and_exports_queries(spark, small_folder, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_plans()
    )
    run("sql", "aum_trend")
    assert "FROM loan_portfolio" in capsys.readouterr().out
    run("query", "aum_trend", "--input", small_folder)
    assert "2024-12" in capsys.readouterr().out
    run(
        "query",
        "aum_trend",
        "--input",
        small_folder,
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert spark.read.csv(str(tmp_path), header=True).count() == 36


def test_screen_quarantines_malformed_lines(tmp_path, capsys):
    # The last line is deliberately malformed.
    (tmp_path / "loans.csv").write_text(f"{HEADER}\n7,1,2024,,,,,,,,,\nend of report\n")
    run("screen", "--input", tmp_path / "loans.csv", "--output", tmp_path / "out")
    assert "1 records accepted, 1 lines quarantined" in capsys.readouterr().out


def test_ingest_processes_each_file_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for count in (1, 2):
        (source_dir / f"{count}.csv").write_text(
            "\n".join([HEADER, *[VALID_CSV_LINE] * count])
        )
        run("ingest", "--input", source_dir, "--output", tmp_path / "out")
    assert sorted(
        values(spark.read.parquet(str(tmp_path / "out" / "audit")), "accepted")
    ) == [1, 2]
    assert spark.read.parquet(str(tmp_path / "out" / "accepted")).count() == 3


def test_validate_merge_refresh_and_stream_process_delivery(spark, tmp_path, capsys):
    versions = [
        loan(1, "2024-01", -5),
        loan(1, "2024-01", 300, loaded_at=datetime(2024, 5, 1)),
    ]
    write_stream_file(tmp_path, "loan_portfolio", versions)
    delivery_path = tmp_path / "loan_portfolio.parquet"
    run("validate", "--input", tmp_path, "--output", tmp_path / "validated")
    run("merge", "--input", delivery_path, "--output", tmp_path / "book")
    run(
        "refresh",
        "--input",
        delivery_path,
        "--output",
        tmp_path / "kpis",
        "--name",
        "first",
    )
    run("stream", "restated-aum", "--input", tmp_path, "--output", tmp_path / "stream")
    assert "1 rows accepted, 1 quarantined" in capsys.readouterr().out
    assert values(
        get_loan_book_table(spark, str(tmp_path / "book")).read(), "outstanding_amount"
    ) == [300]
    assert values(
        spark.read.parquet(str(tmp_path / "kpis" / "figures")), "aum_crores"
    ) == [3]
    assert values(
        spark.read.parquet(str(tmp_path / "stream" / "published")), "outstanding"
    ) == [300]


def test_diff_compares_two_extracts(spark, tmp_path):
    write_stream_file(
        tmp_path / "old", "loan_portfolio", [loan(1, "2024-01"), loan(2, "2024-01")]
    )
    write_stream_file(
        tmp_path / "new",
        "loan_portfolio",
        [loan(2, "2024-01", geography="Rural"), loan(1, "2024-01")],
    )
    extract_paths = [
        tmp_path / side / "loan_portfolio.parquet" for side in ("old", "new")
    ]
    assert (
        run(
            "diff",
            *extract_paths,
            "--output",
            tmp_path / "diff",
            "--ignore",
            "geography",
        )
        == 0
    )
    assert run("diff", *extract_paths, "--output", tmp_path / "diff") == 1
    actual = values(
        spark.read.parquet(str(tmp_path / "diff")),
        "geography",
        "old_count",
        "new_count",
    )
    assert sorted(actual) == [("Metro", 1, 0), ("Rural", 0, 1)]


@pytest.mark.parametrize(
    ("command", "table"),
    [("consolidate", "book"), ("income", "ledger"), ("bureau", "report")],
)
def test_command_prints_published_version_path(
    spark, small_folder, tmp_path, capsys, command, table
):
    assert run(command, "--input", small_folder, "--output", tmp_path) == 0
    version_dir = tmp_path / (tmp_path / "CURRENT").read_text()
    assert (
        capsys.readouterr().out.strip() == str(version_dir)
        and spark.read.parquet(str(version_dir / table)).count() > 0
    )
