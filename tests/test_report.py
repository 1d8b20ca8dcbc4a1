"""Test the KPI batch job and the JSON report."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from loangauge.jobs.report import ReportMeta, write_report
from loangauge.sources.json_document import read_scalars, records, write_document
from loangauge.sources.parquet import read_reporting_tables
from tests.support import arrow_to_tuples, values

META = ReportMeta(company="Made-up Lender", data_range="Jan – Apr 2024")


def read_strict_json(path):
    return json.loads(path.read_text(encoding="utf-8"), parse_constant=pytest.fail)


def build_failing_query(context):
    return context.tables.loan_portfolio.select(
        F.raise_error("no good").cast("int").alias("value")
    )


def test_report_is_valid_for_empty_input(spark, empty_folder, tmp_path):
    outcomes = write_report(
        read_reporting_tables(spark, empty_folder), str(tmp_path / "kpis.json"), META
    )
    report = read_strict_json(tmp_path / "kpis.json")
    assert {(outcome.status, outcome.row_count) for outcome in outcomes} == {("ok", 0)}
    assert not any(report["timeseries"].values()) and set(
        report["summaries"]["kpi_cards"].values()
    ) == {None}


def test_document_overwrite_is_atomic(spark, tmp_path):
    path = tmp_path / "document.json"
    write_document(spark, {"rows": records(spark.range(50))}, str(path))
    write_document(spark, {"rows": records(spark.range(1))}, str(path))
    with pytest.raises(PySparkException):
        write_document(
            spark,
            {"rows": records(spark.range(1).select(F.raise_error("stop").cast("int")))},
            str(path),
        )
    assert read_strict_json(path) == {"rows": [{"id": 0}]}
    assert [file.name for file in tmp_path.iterdir() if file.suffix != ".crc"] == [
        "document.json"
    ]


def test_non_finite_numbers_become_null_and_strings_are_preserved(spark, tmp_path):
    df = spark.sql(
        "SELECT double('NaN') AS `a.b`, double('-inf') AS c, '12' AS d, 1.5E10 AS e"
    )
    write_document(
        spark,
        {"about": {"title": "x"}, "part": {"entry": records(df)}},
        str(tmp_path / "document.json"),
    )
    scalars = read_scalars(spark, str(tmp_path / "document.json"))
    assert sorted(values(scalars, "field", "number_value", "text_value")) == [
        ("a.b", None, None),
        ("c", None, None),
        ("d", None, "12"),
        ("e", 1.5e10, None),
    ]
