"""Test missing-column validation of input tables and recovery from failed overwrites of published tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from loangauge.plans.reporting import par
from loangauge.sources import parquet
from loangauge.sources.parquet import (
    OPTIONAL_COLUMNS,
    MissingColumnError,
    publish,
    read_published,
    stream_input,
)
from tests.support import (
    arrow_table,
    write_stream_file,
    loan,
    loan_table,
    collect_stage_metrics,
    values,
)


def make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 90, id, raise_error('no good')) AS id"
    )


@pytest.mark.parametrize("partition_by", [[], ["year", "month"]])
def test_only_optional_columns_may_be_missing(spark, tmp_path, partition_by):
    def write_loans(df):
        df.write.parquet(
            str(tmp_path / "loan_portfolio.parquet"), "overwrite", partition_by
        )

    loans = loan_table(spark, [loan(1, "2024-01", dpd=30)]).drop(*OPTIONAL_COLUMNS)
    write_loans(loans)
    assert values(par(spark, str(tmp_path)), "par_30_pct") == [100]
    write_loans(loans.withColumnRenamed("dpd_bucket", "days_late"))
    with pytest.raises(MissingColumnError, match="loan_portfolio.* dpd_bucket"):
        par(spark, str(tmp_path))
    with pytest.raises(MissingColumnError):
        stream_input(spark, str(tmp_path), "loan_portfolio")


@pytest.mark.parametrize(
    "column", ["dpd_bucket", "status", "outstanding_amount", "loan_id"]
)
@pytest.mark.parametrize("short_file", ["a 1.parquet", "b 1.parquet"])
def test_missing_column_is_detected_in_any_file(spark, tmp_path, column, short_file):
    loans = arrow_table("loan_portfolio", [loan(1, "2024-01", dpd=30)])
    folder = tmp_path / "loan_portfolio.parquet"
    folder.mkdir()
    for name in ("a 1.parquet", "b 1.parquet"):
        pq.write_table(
            loans.drop_columns(column) if name == short_file else loans, folder / name
        )
    with pytest.raises(MissingColumnError, match=column):
        par(spark, str(tmp_path))


def test_column_validation_reads_no_rows_from_valid_files(spark, tmp_path):
    for start_id in (0, 100):
        write_stream_file(
            tmp_path,
            "loan_portfolio",
            [loan(start_id + n, "2024-01") for n in range(100)],
        )
    _, stages = collect_stage_metrics(
        spark, lambda: parquet.read_input(spark, str(tmp_path), "loan_portfolio")
    )
    assert stages and sum(stage.inputRecords() for stage in stages) == 0


def test_extreme_values_are_not_reported_as_missing_columns(spark, tmp_path):
    write_stream_file(
        tmp_path,
        "loan_portfolio",
        [loan(-(2**63), "2024-01", dpd=-(2**31), geography="\U0010ffff")],
    )
    assert values(par(spark, str(tmp_path)), "par_30_pct") == [0]


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    for version in (1, 2):
        publish(spark.range(version), path)
        with pytest.raises(PySparkException, match="no good"):
            publish(make_failing_df(spark), path)
        assert spark.read.parquet(path).count() == version


def test_standby_copy_serves_reads_and_restores_table_after_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    schema = spark.range(0).schema
    original_overwrite = parquet.overwrite
    assert read_published(spark, path, schema).count() == 0
    publish(spark.range(1), path)

    def fail_on_published_path(df, target):
        return original_overwrite(
            make_failing_df(spark) if target == path else df, target
        )

    with monkeypatch.context() as patched, pytest.raises(PySparkException):
        patched.setattr(parquet, "overwrite", fail_on_published_path)
        publish(spark.range(2), path)
    assert read_published(spark, path, schema).count() == 2
    with pytest.raises(PySparkException):
        publish(make_failing_df(spark), path)
    assert spark.read.parquet(path).count() == 2
