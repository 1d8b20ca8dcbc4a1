"""Test helpers for building input tables and comparing results."""

import math
import re
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema

from loangauge.sources.parquet import INPUT_SCHEMAS

VALID_CSV_LINE = "7,1,2024,Home,10.5,9.25,Active,Retail,Metro,12,0.31,0"


def make_monthly_row(period, **columns):
    """Build a row with year and month columns parsed from a ``YYYY-MM`` period."""
    year, month = map(int, period.split("-"))
    return {"year": year, "month": month, **columns}


def loan(loan_id, period, outstanding=100, status="Active", dpd=0, **other):
    defaults = {
        "product_type": "Home",
        "disbursed_amount": 1000,
        "customer_segment": "Retail",
        "geography": "Metro",
        "interest_rate": 12,
        "emi_amount": 10,
        "customer_id": loan_id,
        "loaded_at": datetime.fromisoformat(f"{period}-28"),
    }
    fields = {
        "loan_id": loan_id,
        "outstanding_amount": outstanding,
        "status": status,
        "dpd_bucket": dpd,
    }
    return make_monthly_row(period, **defaults | fields | other)


def posting(loan_id, period, due, collected, **other):
    defaults = {"posted_at": datetime.fromisoformat(f"{period}-15")}
    return make_monthly_row(
        period,
        loan_id=loan_id,
        amount_due=due,
        amount_collected=collected,
        **defaults | other,
    )


def valuation(loan_id, asset_id, period, value):
    return make_monthly_row(
        period,
        loan_id=loan_id,
        asset_id=asset_id,
        asset_type="Property",
        realisable_value=value,
    )


def make_file_lines(file_name, *lines, first_id=1):
    """Build one row for each raw line of an input file."""
    return [
        {
            "line_id": first_id + i,
            "file_name": file_name,
            "line_no": i + 1,
            "raw_line": line,
        }
        for i, line in enumerate(lines)
    ]


def periods(start, count):
    """Return ``count`` consecutive months from ``start`` as ``YYYY-MM`` strings."""
    year, month = map(int, start.split("-"))
    return [
        f"{year + offset // 12}-{offset % 12 + 1:02d}"
        for offset in range(month - 1, month - 1 + count)
    ]


def arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema. Missing columns are null."""
    decimal_rows = [
        {
            key: Decimal(str(value)) if isinstance(value, float) else value
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(decimal_rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), INPUT_SCHEMAS[name])


def loan_table(spark, rows):
    return table(spark, "loan_portfolio", rows)


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def write_stream_file(folder, name, rows):
    """Add a Parquet file to the table's streaming source directory."""
    source_dir = Path(folder) / f"{name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        source_dir / f"delivery-{len(list(source_dir.iterdir()))}.parquet",
    )


def values(df, *columns):
    """Collect scalars if a single column is requested, otherwise tuples, preserving row order."""
    rows = df.select(*columns or df.columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_stage_metrics(spark, action):
    """Run ``action`` and return its result with the Spark metrics for each stage it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics = []
    for stage_id in stage_ids:
        try:
            metrics.append(store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions Spark evicts skipped stages first, even recent ones. They ran no tasks, so ignore them.
            if "No stage with id" not in str(error):
                raise
    assert metrics or not stage_ids
    return result, metrics


def measure_shuffle_writes(spark, action):
    """Run ``action`` and return its result, shuffle records written and shuffle bytes written."""
    result, stages = collect_stage_metrics(spark, action)
    return (
        result,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def measure_rows_read(spark, action):
    """Run ``action`` and return its result and the number of rows read from files."""
    result, stages = collect_stage_metrics(spark, action)
    return result, sum(stage.inputRecords() for stage in stages)


def run_sql(folder, query):
    """Run a DuckDB query against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            if (Path(folder) / f"{name}.parquet").exists():
                conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def arrow_to_tuples(pa_table):
    return list(zip(*(column.to_pylist() for column in pa_table.columns)))


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two lists of tuples are equal within floating-point tolerance."""

    def sort_key(row):
        return repr(
            [
                value
                for value in row
                if value is not None and not isinstance(value, float)
            ]
        ), repr(row)

    assert len(actual) == len(expected)
    pairs = (
        zip(actual, expected)
        if ordered
        else zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    )
    for actual_row, expected_row in pairs:
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else left == right
            ), (actual_row, expected_row)


def assert_matches_sql(df, folder, query):
    """Assert that ``df`` matches the query's columns, types and rows, in order if it has a top-level ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        arrow_to_tuples(actual),
        arrow_to_tuples(expected),
        ordered=bool(re.search("^ORDER BY", query, re.MULTILINE)),
    )
