"""Tests for CSV export, loading and validation. All malformed input is synthetic."""

import csv
import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from loangauge.jobs.load import MalformedCsvError, load_tables
from loangauge.jobs.screening import screen_loans, screen_received_lines
from loangauge.operators import joins
from loangauge.plans.quality import collections_reconciliation, loan_anomaly_scores
from loangauge.schemas import LOAN_PORTFOLIO, LOAN_RECORDS
from loangauge.session import materialize
from loangauge.sources import csv_records
from loangauge.sources.csv_lines import (
    HEADER,
    accepted_records,
    validate_lines,
    read_lines,
)
from loangauge.sources.csv_records import read_csv_strict
from loangauge.sources.csv_tables import export_csv, write_csv, write_csv_tables
from loangauge.sources.parquet import publish, read_input
from tests.hand_worked import make_hand_calculated_tables
from tests.support import (
    VALID_CSV_LINE,
    make_file_lines,
    loan,
    loan_table,
    measure_rows_read,
    measure_shuffle_writes,
    table,
    values,
)

SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from(list('a ,"\\\n\r\t#\0\ufeff\u2028\x85é😀')), max_size=6
)
VALID_CSV_FILES = {
    "loan_portfolio": f"{HEADER}\n{VALID_CSV_LINE}\n",
    "collections": "loan_id,month,year,amount_due,amount_collected,collection_efficiency\r\n7,1,2024,2,1.5,0.75\r\n",
    "profit_loss": "\ufeffmonth,year,net_interest_income,opex,provisions,pat,net_margin\n1,2024,2.0,1.0,0.2,0.6,30.0\n",
    "risk_metrics": "month,year,gnpa_pct,nnpa_pct,pcr_pct,car_pct,cost_of_funds\n1,2024,4.0,,60.0,18.0,8.0",
}


@pytest.fixture
def plain_folder(tmp_path):
    for name, text in VALID_CSV_FILES.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return tmp_path


def make_csv_lines_df(spark, *lines):
    return table(spark, "loan_csv_lines", make_file_lines("a.csv", HEADER, *lines))


@settings(max_examples=6, deadline=None, database=None)
@given(texts=st.lists(SPECIAL_CHAR_TEXT, min_size=50, max_size=100))
@example(
    texts=[
        '\0"',
        '"\0',
        '\\"',
        "\r",
        "a\r\nb",
        '""',
        '",',
        " a ",
        "null",
        "x" * 100_000,
    ]
)
def test_special_characters_round_trip_through_spark_and_python_readers(
    spark, tmp_path_factory, texts
):
    output_dir = tmp_path_factory.mktemp("export")
    df = loan_table(
        spark,
        [
            loan(n, "2024-01", geography=text, status=text)
            for n, text in enumerate(texts)
        ],
    )
    round_trip_df = export_csv(
        df.select("geography", "loan_id", "status"), str(output_dir)
    )
    assert Counter(values(round_trip_df)) == Counter(
        (text or None, n, text or None) for n, text in enumerate(texts)
    )

    parsed = {}
    for csv_path in output_dir.glob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            parsed |= {
                int(record["loan_id"]): record["geography"]
                for record in csv.DictReader(csv_file)
            }
    assert parsed == dict(enumerate(texts))


def test_export_overwrites_previous_output_and_preserves_microseconds(spark, tmp_path):
    assert write_csv(spark.range(100).repartition(4), str(tmp_path)) == 100
    df = loan_table(
        spark,
        [loan(1, "2024-01", 10**16 - 1, loaded_at=datetime(2024, 3, 10, 2, 30, 0, 1))],
    )
    assert values(export_csv(df, str(tmp_path))) == values(df)


@pytest.mark.parametrize("write", [write_csv, publish])
@pytest.mark.parametrize(
    ("name", "target"), [("notes.txt", ""), (".notes", ""), ("notes.txt", "notes.txt")]
)
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write, name, target):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / name).read_text() == "keep me"


def test_load_registers_csv_files_as_named_tables(spark, plain_folder):
    load_tables(spark, str(plain_folder), str(plain_folder / "loaded"))
    (plain_folder / "loan_portfolio.csv").write_text(
        f"{HEADER}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\n"
    )
    load_tables(spark, str(plain_folder), str(plain_folder / "loaded"))
    assert [spark.table(name).count() for name in VALID_CSV_FILES] == [2, 1, 1, 1]
    assert values(spark.table("risk_metrics"), "gnpa_pct", "nnpa_pct") == [(4, None)]


def test_named_queries_run_on_tables_without_delivery_metadata(spark, plain_folder):
    load_tables(spark, str(plain_folder), str(plain_folder / "loaded"))
    reconciliation_df = collections_reconciliation(spark, str(plain_folder / "loaded"))
    assert values(reconciliation_df) == [(2024, 1, "matched", 1, 1, 2, 1.5)]
    assert loan_anomaly_scores(spark, str(plain_folder / "loaded")).count() == 1


def test_load_rejects_partially_written_table_until_rewritten(spark, tmp_path):
    tables = make_hand_calculated_tables(spark).by_name()
    write_csv_tables(spark, tables, str(tmp_path))
    (tmp_path / "collections.csv" / "_temporary").mkdir()
    with pytest.raises(MalformedCsvError, match="collections.csv"):
        load_tables(spark, str(tmp_path), str(tmp_path / "loaded"))
    write_csv_tables(spark, tables, str(tmp_path))
    assert (
        load_tables(spark, str(tmp_path), str(tmp_path / "loaded")).collections.count()
        == 5
    )


def test_missing_table_error_includes_file_name(spark, tmp_path):
    (tmp_path / "loan_portfolio.csv").write_text(VALID_CSV_FILES["loan_portfolio"])
    with pytest.raises(FileNotFoundError, match="collections.csv"):
        load_tables(spark, str(tmp_path), str(tmp_path / "loaded"))


@pytest.mark.parametrize(
    "text",
    [
        "",
        f"{HEADER.replace('month,year', 'year,month')}\n{VALID_CSV_LINE}\n",
        f"{HEADER}\n{VALID_CSV_LINE},extra\n",
        f"{HEADER}\n7,1,2024\n",
        f"{HEADER}\n{VALID_CSV_LINE.replace('0.31', 'pending')}\n",
        HEADER + "\n" + VALID_CSV_LINE.replace("Home", '"Ho"me"'),
        HEADER + "\n" + VALID_CSV_LINE.replace("10.5", '"1,5"'),
        f"{HEADER}\n{VALID_CSV_LINE.replace('9.25', '9.259')}\n",
        f"{HEADER}\n{VALID_CSV_LINE.replace('7,1,', ',1,')}\n",
        f"{HEADER}\n{VALID_CSV_LINE.replace('7,1,', '7,13,')}\n",
    ],
    ids=[
        *(
            "no header",
            "swapped header",
            "long row",
            "short row",
            "bad number",
            "stray quote",
        ),
        *("decimal comma", "surplus decimal", "no loan id", "month 13"),
    ],
)
def test_load_fails_on_invalid_header_or_malformed_row(spark, plain_folder, text):
    (plain_folder / "loan_portfolio.csv").write_text(text)
    with pytest.raises(MalformedCsvError, match="loan_portfolio.csv"):
        load_tables(spark, str(plain_folder), str(plain_folder / "loaded"))


def test_header_error_identifies_invalid_file_among_valid_files(spark, tmp_path):
    (tmp_path / "sound.csv").write_text(VALID_CSV_FILES["loan_portfolio"])
    (tmp_path / "headless.csv").write_text(f"{VALID_CSV_LINE}\n{HEADER}\n")
    with pytest.raises(MalformedCsvError, match="headless.csv"):
        read_csv_strict(spark, str(tmp_path), LOAN_RECORDS)


@settings(max_examples=3, deadline=None, database=None)
@given(
    texts=st.lists(SPECIAL_CHAR_TEXT, min_size=50, max_size=100),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_multiline_csv_is_read_across_multiple_partitions(
    spark, tmp_path_factory, texts, ending
):
    texts = [
        *texts,
        f"a\n{VALID_CSV_LINE}\n\n{HEADER}\r\nb",
        'longer than a "block"\n' * 100,
        '"\n"',
    ]
    prefix, suffix = VALID_CSV_LINE.removeprefix("7").split("Metro")
    quoted_fields = ['"' + text.replace('"', '""') + '"' for text in texts]
    csv_path = tmp_path_factory.mktemp("large") / "loans.csv"
    csv_path.write_bytes(
        ending.join(
            [
                HEADER,
                *(f"{n}{prefix}{text}{suffix}" for n, text in enumerate(quoted_fields)),
            ]
        ).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = (
            read_csv_strict(spark, str(csv_path), LOAN_RECORDS)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((row.loan_id, row.geography or "") for row in rows) == list(
        enumerate(texts)
    )
    assert len({row.task for row in rows}) > 5


def test_loads_very_long_multiline_field(spark, plain_folder):
    address = "line\n" * 150_000
    (plain_folder / "loan_portfolio.csv").write_text(
        f"{HEADER}\n" + VALID_CSV_LINE.replace("Metro", f'"{address}"')
    )
    tables = load_tables(spark, str(plain_folder), str(plain_folder / "loaded"))
    assert values(tables.loan_portfolio, "geography") == [address]


@pytest.mark.parametrize(
    "address",
    ["one\ntwo\nthree", f"one\n{VALID_CSV_LINE}\nthree"],
    ids=["plain", "like a record"],
)
def test_single_line_records_are_not_shuffled_or_materialized_above_broadcast_limit(
    spark, tmp_path, monkeypatch, address
):
    materialized_dfs = []
    monkeypatch.setattr(
        joins, "_size_in_bytes", lambda df: joins.BROADCAST_LIMIT_BYTES + 1
    )
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    records = [
        VALID_CSV_LINE.replace("Metro", f'"{address}"'),
        *[VALID_CSV_LINE] * 999,
    ] * 20
    (tmp_path / "loans.csv").write_text("\n".join([HEADER, *records]))
    actual, shuffle_records, _ = measure_shuffle_writes(
        spark,
        lambda: values(
            read_csv_strict(spark, str(tmp_path), LOAN_RECORDS), "geography"
        ),
    )
    assert Counter(actual) == {address: 20, "Metro": 19_980}
    assert (
        0 < shuffle_records < 500 and sum(df.count() for df in materialized_dfs) < 200
    )


@pytest.mark.parametrize(
    "address", ["Metro", "one\n\nthree"], ids=["one line", "several lines"]
)
def test_file_is_scanned_once_for_validation_and_once_for_parsing(
    spark, tmp_path, address
):
    text = "\n".join(
        [
            HEADER,
            *[VALID_CSV_LINE.replace("Metro", f'"{address}"'), VALID_CSV_LINE] * 50,
        ]
    )
    (tmp_path / "loans.csv").write_text(text)
    actual, rows_read = measure_rows_read(
        spark,
        lambda: values(
            read_csv_strict(spark, str(tmp_path), LOAN_RECORDS), "geography"
        ),
    )
    assert Counter(actual) == Counter([address, "Metro"] * 50)
    assert rows_read == 2 * len(text.splitlines())


@pytest.mark.parametrize(
    "address", ["Metro", "one\ntwo"], ids=["one line", "several lines"]
)
def test_preserves_duplicates_and_nulls_with_blank_lines_and_empty_files(
    spark, tmp_path, address
):
    quoted_record = VALID_CSV_LINE.replace("Metro", f'"{address}"')
    null_geography_record = VALID_CSV_LINE.replace("Metro", "")
    (tmp_path / "empty.csv").write_text("")
    assert values(read_csv_strict(spark, str(tmp_path), LOAN_RECORDS)) == []
    (tmp_path / "bare.csv").write_text(HEADER)
    (tmp_path / "loans.csv").write_text(
        "\n".join(
            [
                HEADER,
                "",
                quoted_record,
                quoted_record,
                "\r",
                HEADER,
                null_geography_record,
                "",
                "",
            ]
        )
    )
    assert Counter(
        values(read_csv_strict(spark, str(tmp_path), LOAN_RECORDS), "geography")
    ) == {address: 2, None: 1}
    (tmp_path / "indented.csv").write_text(f"\n{HEADER}\n{VALID_CSV_LINE}")
    with pytest.raises(
        MalformedCsvError, match="indented.csv does not start with the header"
    ):
        read_csv_strict(spark, str(tmp_path), LOAN_RECORDS)


@pytest.mark.parametrize(
    "address",
    ["Metro", "a\nb", f"a\n{',' * 13}\nb"],
    ids=["plain", "broken", "like a record"],
)
def test_codegen_for_widest_schema_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys, address
):
    record = VALID_CSV_LINE.replace("Metro", f'"{address}"') + ",5,2024-01-28"
    (tmp_path / "loans.csv").write_text(
        "\n".join([",".join(LOAN_PORTFOLIO.names), record])
    )
    df = read_csv_strict(spark, str(tmp_path), LOAN_PORTFOLIO)
    assert [row.geography for row in df.collect()] == [address]
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_quoted_and_unquoted_fields_parse_identically(spark):
    texts = [None, '"', '""', ",", '",', ',"', '","', 'a"b', " ", "😀"]
    rows = [
        [
            text or "" if field == "Metro" else field
            for field in VALID_CSV_LINE.split(",")[:-1]
        ]
        + [""]
        for text in texts
    ]
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows
    ]
    accepted_df = accepted_records(
        validate_lines(make_csv_lines_df(spark, *lines))
    ).orderBy("line_id")
    assert values(accepted_df, "loan_id", "geography", "dpd_bucket") == [
        (7, text, None) for text in texts
    ]
    overflow_lines = [
        VALID_CSV_LINE.replace("10.5", amount) for amount in ("9" * 17, f'"{"9" * 17}"')
    ]
    assert Counter(
        values(validate_lines(make_csv_lines_df(spark, *overflow_lines)), "verdict")
    ) == {"skipped": 1, "type": 2}


def test_unclosed_quote_error_includes_file_name(spark, tmp_path):
    (tmp_path / "open.csv").write_text(
        "\n".join([HEADER, VALID_CSV_LINE.replace("Metro", '"Metro'), VALID_CSV_LINE])
    )
    with pytest.raises(
        MalformedCsvError, match="open.csv has a quote that is never closed"
    ):
        read_csv_strict(spark, str(tmp_path), LOAN_RECORDS)


def test_validate_lines_applies_first_matching_rule(spark):
    cases = {
        VALID_CSV_LINE: "accepted",
        "": "skipped",
        None: "skipped",
        HEADER: "skipped",
        VALID_CSV_LINE + ",": "shape",
        VALID_CSV_LINE.replace("Home", 'Ho"me'): "shape",
        VALID_CSV_LINE.replace("10.5", "10.505"): "type",
        VALID_CSV_LINE.replace("10.5", '"1,000"'): "type",
        VALID_CSV_LINE + "\n": "type",
        VALID_CSV_LINE.replace("7,1,", "x,13,"): "type",
        VALID_CSV_LINE.replace("7,1,", "7,13,"): "key",
        VALID_CSV_LINE.replace("7,1,", '"",1,'): "key",
    }
    assert (
        dict(
            values(
                validate_lines(make_csv_lines_df(spark, *cases)), "raw_line", "verdict"
            )
        )
        == cases
    )


def test_long_quoted_field_is_not_truncated(spark):
    address = 'Plot "7", ' * 50_000
    line = VALID_CSV_LINE.replace("Metro", '"' + address.replace('"', '""') + '"')
    assert values(
        accepted_records(validate_lines(make_csv_lines_df(spark, line))), "geography"
    ) == [address]


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for name, count in (("long.csv", 2000), ("short.csv", 3)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({line.line_id for line in lines}) == 2003
    assert all(line.raw_line == str(line.line_no) for line in lines)


def test_screening_is_idempotent(spark, tmp_path):
    for _ in range(2):
        result = screen_received_lines(
            make_csv_lines_df(spark, VALID_CSV_LINE, VALID_CSV_LINE, "junk"),
            str(tmp_path),
        )
    assert sorted(values(result.accepted, "line_id")) == [2, 3]
    assert values(result.quarantine, "raw_line", "reason") == [("junk", "shape")]


def test_validation_preserves_all_rows_and_reports_all_violations(
    spark, awkward_folder, tmp_path
):
    loans_df = read_input(spark, awkward_folder, "loan_portfolio")
    accepted_df, quarantine_df = screen_loans(loans_df, str(tmp_path))
    assert Counter(
        values(accepted_df) + values(quarantine_df.drop("breaches"))
    ) == Counter(values(loans_df))
    assert ["unknown_bucket", "negative_balance", "unflagged_npa"] in values(
        quarantine_df, "breaches"
    )
