"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from loangauge.jobs.bureau import LOANS_PER_RECORD, export_to_bureau
from loangauge.jobs.deliveries import IncrementalKpiTable, get_loan_book_table
from loangauge.jobs.income import recognise_income
from loangauge.jobs.kpi_batch import STANDARD_KPIS, Kpi, Outcome, run_kpi_batch, sql_kpi
from loangauge.jobs.load import load_tables
from loangauge.jobs.managed_book import consolidate_book
from loangauge.jobs.prepare import prepare_source_tables
from loangauge.jobs.report import ReportMeta, run_report
from loangauge.jobs.screening import screen_loans, screen_received_lines
from loangauge.operators.differences import DIFF_COLUMNS, diff_extracts
from loangauge.operators.quality import compute_control_totals
from loangauge.operators.summaries import REPORTING_YEAR
from loangauge.plans import get_named_plans, load_sql_statement
from loangauge.schemas import LOAN_PORTFOLIO
from loangauge.session import create_spark_session
from loangauge.sources.csv_lines import read_lines, with_file_metadata
from loangauge.sources.csv_tables import write_csv
from loangauge.sources.parquet import (
    publish,
    read_input,
    read_inputs,
    read_reporting_tables,
    stream_input,
)
from loangauge.streaming import (
    alerts,
    book,
    deadlines,
    ingest,
    matching,
    sessions,
    windows,
)
from loangauge.streaming.running import Trigger

# Maps each streaming job name to its entry point and input tables.
STREAMING_JOBS = {
    "par": (book.track_par, ["loan_portfolio"]),
    "restated-aum": (book.track_restated_aum, ["loan_portfolio"]),
    "loan-state": (book.track_loan_state, ["loan_portfolio"]),
    "npa-alerts": (alerts.raise_npa_alerts, ["loan_portfolio"]),
    "missing-deliveries": (deadlines.watch_deliveries, ["loan_portfolio"]),
    "payment-sessions": (sessions.track_payment_sessions, ["collections"]),
    "collection-windows": (windows.track_collection_windows, ["collections"]),
    "collection-efficiency": (
        matching.track_collection_efficiency,
        ["collections", "loan_portfolio"],
    ),
}

CSV_FOLDER_HELP = "folder of <table>.csv tables"
PARQUET_FOLDER_HELP = "folder of <table>.parquet tables"
VERSIONED_FOLDER_HELP = (
    "folder in which each run adds an edition and the file CURRENT names the latest"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a KPI failed or two extracts differ."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loangauge").setLevel(logging.INFO)
    return options.run(options) or 0


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, plan in get_named_plans().items():
        print(f"{name:<30}{inspect.getdoc(plan)}")


def _sql(options: argparse.Namespace) -> None:
    """Print the reference SQL for a named query, in the DuckDB dialect."""
    print(
        load_sql_statement(options.name)
        or f"-- {options.name} is estimated or solved numerically and has no SQL."
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query and write its result or show the first rows."""
    result_df = get_named_plans()[options.name](create_spark_session(), options.input)
    if not options.output:
        result_df.show(options.rows, truncate=40)
    elif options.format == "csv":
        write_csv(result_df, options.output)
    else:
        publish(result_df, options.output)


def _prepare(options: argparse.Namespace) -> None:
    """Derive the four reporting tables from the loan tape and the plans."""
    prepare_source_tables(create_spark_session(), options.input, options.output)


def _load(options: argparse.Namespace) -> None:
    """Load four CSV tables into an input folder for the other commands and show their control totals."""
    tables = load_tables(
        create_spark_session(), options.input, options.output
    ).by_name()
    compute_control_totals(tables).show(
        sum(len(df.columns) for df in tables.values()), truncate=False
    )


def _report(options: argparse.Namespace) -> int:
    """Publish the KPIs and summaries of four CSV tables as one JSON document."""
    meta = ReportMeta(
        company=options.company,
        data_range=options.data_range,
        currency=options.currency,
    )
    outcomes = run_report(
        create_spark_session(),
        options.input,
        options.output,
        meta,
        options.year,
        _build_kpi_registry(options),
    )
    return _exit_code(outcomes)


def _batch(options: argparse.Namespace) -> int:
    """Write all or selected KPIs, one Parquet table per KPI."""
    tables = read_reporting_tables(create_spark_session(), options.input)
    return _exit_code(
        run_kpi_batch(
            tables, options.output, _build_kpi_registry(options), options.only
        )
    )


def _screen(options: argparse.Namespace) -> None:
    """Write the valid records from incoming loan files and quarantine invalid lines."""
    result = screen_received_lines(
        read_lines(create_spark_session(), options.input), options.output
    )
    print(
        f"{result.accepted.count()} records accepted, {result.quarantine.count()} lines quarantined"
    )


def _validate(options: argparse.Namespace) -> None:
    """Write the loan rows that pass all validation rules and quarantine the rest."""
    result = screen_loans(
        read_input(create_spark_session(), options.input, "loan_portfolio"),
        options.output,
    )
    print(
        f"{result.accepted.count()} rows accepted, {result.quarantine.count()} quarantined"
    )


def _merge(options: argparse.Namespace) -> None:
    """Upsert one delivery of loan rows into the loan book table."""
    get_loan_book_table(create_spark_session(), options.output).merge(
        _read_delivery(options)
    )


def _refresh(options: argparse.Namespace) -> None:
    """Incrementally refresh the monthly KPI table from one delivery of loan rows."""
    IncrementalKpiTable(create_spark_session(), options.output).refresh(
        options.name, _read_delivery(options)
    )


def _diff(options: argparse.Namespace) -> int:
    """Write the rows that differ between two loan book extracts."""
    old_df, new_df = (
        create_spark_session().read.parquet(path) for path in (options.old, options.new)
    )
    columns = [name for name in DIFF_COLUMNS if name not in options.ignore]
    diff_count = publish(diff_extracts(old_df, new_df, columns), options.output).count()
    print(f"{diff_count} rows differ")
    return int(diff_count > 0)


def _consolidate(options: argparse.Namespace) -> None:
    """Consolidate in-house, purchased and partner loans into one book, with monthly KPIs by source."""
    sources = read_inputs(
        create_spark_session(),
        options.input,
        "loan_portfolio",
        "loan_tape",
        "loan_csv_lines",
    )
    print(consolidate_book(*sources, options.output).path)


def _income(options: argparse.Namespace) -> None:
    """Write the per-loan interest ledger and its reconciliation with the accounts."""
    print(
        recognise_income(
            read_reporting_tables(create_spark_session(), options.input), options.output
        ).path
    )


def _bureau(options: argparse.Namespace) -> None:
    """Write the yearly submissions for a credit bureau."""
    tables = read_inputs(
        create_spark_session(), options.input, "loan_portfolio", "collections"
    )
    print(export_to_bureau(*tables, options.output, options.loans_per_record).path)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that have arrived since it last ran."""
    spark, (job, table_names) = create_spark_session(), STREAMING_JOBS[options.job]
    streams = (stream_input(spark, options.input, name) for name in table_names)
    job(*streams, options.output, _build_trigger(options)).query.awaitTermination()


def _ingest(options: argparse.Namespace) -> None:
    """Validate and audit the loan files received since the last run."""
    lines = with_file_metadata(create_spark_session().readStream.text(options.input))
    ingest.ingest_received_files(
        lines, options.output, _build_trigger(options)
    ).query.awaitTermination()


def _build_trigger(options: argparse.Namespace) -> Trigger:
    return (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )


def _read_delivery(options: argparse.Namespace) -> DataFrame:
    """Read a delivery of loan rows, failing on a missing column rather than filling it with nulls."""
    return (
        create_spark_session()
        .read.parquet(options.input)
        .select(*LOAN_PORTFOLIO.names)
        .to(LOAN_PORTFOLIO)
    )


def _build_kpi_registry(options: argparse.Namespace) -> dict[str, Kpi]:
    return {
        **STANDARD_KPIS,
        **{
            file.stem: sql_kpi(file.read_text(encoding="utf-8")) for file in options.sql
        },
    }


def _exit_code(outcomes: Sequence[Outcome]) -> int:
    return int(any(outcome.error for outcome in outcomes))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loangauge", description="Lending-portfolio analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, input_help: str = "", output_help: str = ""
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for flag, help_text in (("--input", input_help), ("--output", output_help)):
            if help_text:
                command_parser.add_argument(flag, required=True, help=help_text)
        return command_parser

    add_command("list", _list)

    query_parser = add_command("query", _query, PARQUET_FOLDER_HELP)
    for subparser in (query_parser, add_command("sql", _sql)):
        subparser.add_argument(
            "name",
            choices=get_named_plans(),
            metavar="name",
            help="see the list command",
        )
    query_parser.add_argument(
        "--output", help="folder to replace with the whole result"
    )
    query_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    query_parser.add_argument(
        "--rows", type=int, default=40, help="rows to show when there is no --output"
    )

    add_command("prepare", _prepare, PARQUET_FOLDER_HELP, CSV_FOLDER_HELP)

    report_parser = add_command("report", _report, CSV_FOLDER_HELP, "JSON file")
    report_parser.add_argument("--company", required=True)
    report_parser.add_argument(
        "--data-range", required=True, help="the months covered, in words"
    )
    report_parser.add_argument("--currency", default=ReportMeta.currency)
    report_parser.add_argument(
        "--year",
        type=int,
        default=REPORTING_YEAR,
        help="year of the collection summaries",
    )

    add_command("load", _load, CSV_FOLDER_HELP, PARQUET_FOLDER_HELP)

    batch_parser = add_command(
        "batch", _batch, PARQUET_FOLDER_HELP, "folder for one table per KPI"
    )
    batch_parser.add_argument("--only", nargs="+", metavar="KPI")

    for subparser in (report_parser, batch_parser):
        subparser.add_argument(
            "--sql",
            nargs="+",
            type=Path,
            default=[],
            metavar="FILE",
            help="further KPIs, each named after its file",
        )

    add_command(
        "screen",
        _screen,
        "received CSV files",
        "folder for the accepted and quarantine tables",
    )
    add_command(
        "validate",
        _validate,
        PARQUET_FOLDER_HELP,
        "folder for the accepted and quarantine tables",
    )
    add_command("merge", _merge, "Parquet delivery", "folder of the stored book")
    refresh_parser = add_command(
        "refresh", _refresh, "Parquet delivery", "folder of the stored KPIs"
    )
    refresh_parser.add_argument(
        "--name",
        required=True,
        help="name of the delivery; one that is done is skipped",
    )

    diff_parser = add_command(
        "diff", _diff, output_help="folder to replace with the differing rows"
    )
    for extract in ("old", "new"):
        diff_parser.add_argument(extract, help=f"the {extract} extract, as Parquet")
    diff_parser.add_argument(
        "--ignore", nargs="+", default=[], choices=DIFF_COLUMNS[3:], metavar="COLUMN"
    )

    add_command("consolidate", _consolidate, PARQUET_FOLDER_HELP, VERSIONED_FOLDER_HELP)
    add_command("income", _income, PARQUET_FOLDER_HELP, VERSIONED_FOLDER_HELP)
    bureau_parser = add_command(
        "bureau", _bureau, PARQUET_FOLDER_HELP, VERSIONED_FOLDER_HELP
    )
    bureau_parser.add_argument("--loans-per-record", type=int, default=LOANS_PER_RECORD)

    stream_parser = add_command(
        "stream",
        _stream,
        "folder of <table>.parquet folders",
        "folder for checkpoint, state and results",
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    ingest_parser = add_command(
        "ingest",
        _ingest,
        "folder in which CSV files arrive",
        "folder for checkpoint and results",
    )
    for subparser in (stream_parser, ingest_parser):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, a batch every so often: '5 minutes'",
        )
    return parser
