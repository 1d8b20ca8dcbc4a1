"""Test the streaming jobs, restarting them after every input and replaying each micro-batch."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from loangauge.operators import joins
from loangauge.operators.intervals import number_sessions
from loangauge.sources.csv_lines import HEADER
from loangauge.sources.parquet import publish, stream_input
from loangauge.sources.stored import BatchLog
from loangauge.streaming import log
from loangauge.streaming.alerts import raise_npa_alerts
from loangauge.streaming.book import track_loan_state, track_par, track_restated_aum
from loangauge.streaming.deadlines import watch_deliveries
from loangauge.streaming.ingest import ingest_received_files
from loangauge.streaming.matching import track_collection_efficiency
from loangauge.streaming.sessions import track_payment_sessions
from loangauge.streaming.windows import track_collection_windows
from tests.support import (
    VALID_CSV_LINE,
    write_stream_file,
    make_file_lines,
    loan,
    collect_stage_metrics,
    posting,
    values,
)

NOON = datetime(2024, 3, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that writes input rows, fails the job between batch write and commit, then restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handle_batch):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, handle_batch_then_fail)

    def run_job(job, table_names):
        streams = (stream_input(spark, str(tmp_path), name) for name in table_names)
        running_job = job(*streams, str(tmp_path / "job"), {"availableNow": True})
        running_job.query.awaitTermination()
        return running_job.result()

    def run_with_replay(job, **tables):
        for name, rows in tables.items():
            write_stream_file(tmp_path, name, rows)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="before the commit"
        ):
            patched.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            run_job(job, tables)
        return run_job(job, tables)

    return run_with_replay


@pytest.fixture
def early_merges(monkeypatch):
    """Lower the fan-in so that log compaction triggers within a test's few batches."""
    monkeypatch.setattr(log, "FAN_IN", 2)


def loaded_on_day(day):
    return {"loaded_at": NOON + timedelta(days=day)}


def test_par_includes_row_arriving_years_late(feed):
    initial_df = feed(
        track_par, loan_portfolio=[loan(1, "2020-01", 300), loan(1, "2024-01", 100)]
    )
    assert values(initial_df, "year", "total_aum_crores") == [(2020, 3), (2024, 1)]
    updated_df = feed(track_par, loan_portfolio=[loan(2, "2020-01", 100, "NPA", 60)])
    assert values(updated_df.filter("year = 2020")) == [(2020, 1, 2, 4, 25, 25, 25, 0)]


def test_restatement_retracts_previous_version(feed):
    feed(
        track_restated_aum,
        loan_portfolio=[
            loan(1, "2024-01", **loaded_on_day(1)),
            loan(1, "2024-02", **loaded_on_day(1)),
        ],
    )
    restated_rows = [
        loan(1, "2024-01", 70, "NPA", product_type="Vehicle", **loaded_on_day(2)),
        loan(1, "2024-01", 999, **loaded_on_day(0)),
        loan(1, "2024-02", 0, "Closed", **loaded_on_day(2)),
    ]
    assert values(feed(track_restated_aum, loan_portfolio=restated_rows)) == [
        (2024, 1, "Vehicle", 1, 1, 70, 70)
    ]


def test_late_row_updates_only_worst_arrears(feed):
    feed(
        track_loan_state,
        loan_portfolio=[
            loan(1, "2024-02", None, dpd=30),
            loan(2, "2024-02", 0, "Closed", None),
        ],
    )
    state_df = feed(
        track_loan_state,
        loan_portfolio=[loan(1, "2024-01", 500, "NPA", 90, **loaded_on_day(9))],
    )
    assert sorted(values(state_df)) == [
        (1, 2024, 2, "Active", None, 30, 90),
        (2, 2024, 2, "Closed", 0, None, None),
    ]


@pytest.mark.parametrize("job", [track_loan_state, raise_npa_alerts])
def test_small_batch_on_large_state_writes_only_updated_loans(
    spark, feed, tmp_path, job
):
    feed(job, loan_portfolio=[loan(n, "2024-01") for n in range(5000)])
    existing_files = set((tmp_path / "job").rglob("*.parquet"))
    feed(job, loan_portfolio=[loan(n, "2024-02") for n in range(50)] * 2)
    assert (
        spark.read.parquet(
            *map(str, set((tmp_path / "job").rglob("*.parquet")) - existing_files)
        ).count()
        == 50
    )


@pytest.mark.usefixtures("early_merges")
def test_log_compaction_limits_file_count_and_loses_no_data_on_failure(
    spark, tmp_path, monkeypatch
):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1).selectExpr(
            "id AS loan_id", "1 AS part"
        )

    def fail_during_compaction(df):
        return df if df.count() == 1 else df.filter("raise_error('stopped') IS NULL")

    log_args = spark, str(tmp_path), make_batch(0).schema, ["part"]
    compacted_log = log.CompactedLog(*log_args)
    file_counts = []
    for batch_id in range(8):
        if batch_id % 2:
            with pytest.raises(PySparkException, match="stopped"):
                log.CompactedLog(*log_args, fail_during_compaction).write(
                    batch_id, make_batch(batch_id)
                )
        assert sorted(values(compacted_log.read(), "loan_id")) == list(range(batch_id))
        for _ in range(2):
            compacted_log.write(batch_id, make_batch(batch_id))
        assert sorted(
            values(
                compacted_log.before(batch_id).union(compacted_log.rows_of(batch_id)),
                "loan_id",
            )
        ) == list(range(batch_id + 1))
        file_counts.append(len(compacted_log.read().inputFiles()))
    assert file_counts == [1, 1, 2, 1, 2, 2, 3, 1]


@pytest.mark.usefixtures("early_merges")
def test_alerts_alternate_across_restarts(feed):
    def make_row(period, status, day):
        return loan(1, period, status=status, **loaded_on_day(day))

    feed(raise_npa_alerts, loan_portfolio=[make_row("2024-02", "NPA", 0)] * 2)
    ignored_rows = [
        make_row("2024-01", "Active", 1),
        make_row("2024-02", "Active", -1),
        make_row("2024-03", "active", 2),
    ]
    feed(raise_npa_alerts, loan_portfolio=ignored_rows)
    status_updates = [
        make_row("2024-02", "NPA", 3),
        make_row("2024-02", "Active", 4),
        make_row("2024-03", "NPA", 4),
    ]
    feed(raise_npa_alerts, loan_portfolio=status_updates)
    alerts_df = feed(
        raise_npa_alerts, loan_portfolio=[make_row("2024-04", "Closed", 5)]
    ).orderBy("loaded_at", "month")
    assert values(alerts_df, "month", "alert") == [
        (2, "entered"),
        (2, "left"),
        (3, "entered"),
        (4, "left"),
    ]


def test_redelivered_posting_counts_once_in_each_of_seven_windows(spark, feed):
    end_of_day_posting = posting(
        1, "2024-03", 10, None, posted_at=datetime(2024, 3, 11) - ONE_MICROSECOND
    )
    feed(
        track_collection_windows,
        collections=[end_of_day_posting, posting(1, "2030-01", 1, 1)],
    )
    windows_df = feed(
        track_collection_windows,
        collections=[end_of_day_posting, end_of_day_posting | {"amount_collected": 5}],
    )
    assert sorted(values(windows_df))[:-7] == [
        (date(2024, 3, day), 2, 20, 5, 25) for day in range(4, 11)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_window_writer_task_does_not_aggregate(feed, monkeypatch):
    writer_metrics = []

    def publish_with_metrics(df, path):
        _, stages = collect_stage_metrics(df.sparkSession, lambda: publish(df, path))
        writer_metrics.extend(
            (stage.numTasks(), stage.peakExecutionMemory())
            for stage in stages
            if stage.outputRecords()
        )

    monkeypatch.setattr("loangauge.streaming.running.publish", publish_with_metrics)
    postings = [
        posting(1, "2024-03", 1, 1, posted_at=NOON + timedelta(days=day))
        for day in range(40)
    ]
    assert feed(track_collection_windows, collections=postings).count() == 46
    assert set(writer_metrics) == {(1, 0)}


@pytest.mark.usefixtures("early_merges")
def test_stream_join_matches_within_sixty_days_inclusive_in_any_arrival_order(feed):
    def make_posting(offset, amount_due):
        return posting(1, "2024-02", amount_due, None, posted_at=NOON + offset)

    join_window = timedelta(days=60)
    loan_row = loan(1, "2024-02", loaded_at=NOON)
    early_postings = [
        make_posting(-join_window, 1),
        make_posting(-join_window - ONE_MICROSECOND, 100),
    ]
    late_postings = [
        make_posting(join_window, 2),
        make_posting(join_window + ONE_MICROSECOND, 100),
    ]
    assert (
        values(
            feed(
                track_collection_efficiency,
                collections=early_postings,
                loan_portfolio=[],
            )
        )
        == []
    )
    matched_df = feed(
        track_collection_efficiency, collections=[], loan_portfolio=[loan_row]
    )
    assert values(matched_df) == [(2024, "Home", "Metro", 1, 1, None, None)]
    updated_df = feed(
        track_collection_efficiency,
        collections=late_postings,
        loan_portfolio=[loan_row],
    )
    assert values(updated_df) == [(2024, "Home", "Metro", 4, 6, None, None)]


def test_join_key_skewed_on_both_sides_counts_every_pair(feed):
    hours = range(0, 6000, 4)
    postings = [
        posting(1, "2024-02", 1, 0.5, posted_at=NOON + timedelta(hours=hour))
        for hour in hours
    ]
    loans = [
        loan(1, "2024-02", loaded_at=NOON + timedelta(hours=hour)) for hour in hours
    ]
    feed(
        track_collection_efficiency,
        collections=postings[:900],
        loan_portfolio=loans[600:],
    )
    result_df = feed(
        track_collection_efficiency,
        collections=postings[900:],
        loan_portfolio=loans[:600],
    )
    pair_count = sum(
        abs(posted_hour - loaded_hour) <= 60 * 24
        for posted_hour in hours
        for loaded_hour in hours
    )
    assert values(result_df) == [
        (2024, "Home", "Metro", pair_count, pair_count, pair_count / 2, 50)
    ]


@pytest.mark.usefixtures("early_merges")
def test_late_receipt_merges_two_sessions_and_retracts_both(spark, feed, tmp_path):
    def make_receipt(offset, amount=1):
        return posting(1, "2024-03", 0, amount, posted_at=NOON + offset)

    gap = timedelta(days=45)
    initial_postings = [
        make_receipt(0 * gap),
        make_receipt(2 * gap, 2),
        make_receipt(3 * gap + ONE_MICROSECOND, 4),
        make_receipt(gap, 0),
        make_receipt(gap, -1),
        make_receipt(gap, None),
    ]
    before = sorted(values(feed(track_payment_sessions, collections=initial_postings)))
    assert [row[3:] for row in before] == [(1, 1), (1, 2), (1, 4)]
    after = sorted(
        values(
            feed(
                track_payment_sessions,
                collections=[
                    make_receipt(gap, 8),
                    make_receipt(gap, 16),
                    *initial_postings,
                ],
            )
        )
    )
    assert after == [(1, NOON, NOON + 2 * gap, 4, 27), before[2]]
    changes_df = (
        spark.read.parquet(str(tmp_path / "job" / "changes"))
        .filter("batch = 1")
        .drop("batch")
    )
    assert set(values(changes_df)) == {
        (*before[0], "withdrawn"),
        (*before[1], "withdrawn"),
        (*after[0], "published"),
    }


def test_receipts_are_deduplicated_without_state_store(feed, tmp_path, monkeypatch):
    receipts = [
        posting(loan_id, "2024-03", None, 1, posted_at=NOON) for loan_id in (None, 0, 1)
    ]
    feed(track_payment_sessions, collections=receipts * 2)
    monkeypatch.setattr("loangauge.streaming.sessions.tasks_for", lambda df: 3)
    monkeypatch.setattr(
        "loangauge.streaming.sessions.tasks_for_rows", lambda spark, count: 3
    )
    sessions_df = feed(
        track_payment_sessions,
        collections=[*receipts, *[receipts[2] | {"amount_due": 0}] * 2],
    )
    assert set(values(sessions_df, "loan_id", "receipt_count")) == {
        (None, 1),
        (0, 1),
        (1, 2),
    }
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_receipt_batch_is_not_rescanned_for_size_estimation(feed):
    with patch.object(
        joins, "_size_in_bytes", side_effect=joins._size_in_bytes
    ) as size_spy:
        for period in ("2024-03", "2024-04"):
            sessions_df = feed(
                track_payment_sessions, collections=[posting(1, period, 0, 1)]
            )
    assert values(sessions_df, "receipt_count") == [2] and not size_spy.called


def test_stored_sessions_are_remerged_only_when_in_multiple_folders(
    spark, feed, tmp_path
):
    merge_counts, gap = [], timedelta(days=45)
    for timestamps in ([None, NOON], [NOON + gap], [NOON + 2 * gap]):
        with patch(
            "loangauge.streaming.sessions.number_sessions", side_effect=number_sessions
        ) as merge_spy:
            feed(
                track_payment_sessions,
                collections=[
                    posting(1, "2024-03", 0, 1, posted_at=timestamp)
                    for timestamp in timestamps
                ],
            )
        # Each batch runs twice, and reading the result adds one more call.
        merge_counts.append((merge_spy.call_count - 1) / 2)
    changes_df = spark.read.parquet(str(tmp_path / "job" / "changes"))
    assert sorted(
        values(
            changes_df,
            "batch",
            "change",
            "first_posted_at",
            "last_posted_at",
            "total_collected",
        )
    ) == [
        (0, "published", NOON, NOON, 2),
        (1, "published", NOON, NOON + gap, 3),
        (1, "withdrawn", NOON, NOON, 2),
        (2, "published", NOON, NOON + 2 * gap, 4),
        (2, "withdrawn", NOON, NOON + gap, 3),
    ]
    assert merge_counts == [1, 2, 3]


def test_batches_without_new_receipts_leave_sessions_unchanged(spark, feed, tmp_path):
    due_posting = posting(1, "2024-03", 5, None)
    receipt = posting(None, "2024-03", None, 2, posted_at=NOON)
    assert values(feed(track_payment_sessions, collections=[due_posting])) == []
    for batch_rows in ([receipt] * 2, [receipt], [due_posting]):
        assert values(feed(track_payment_sessions, collections=batch_rows)) == [
            (None, NOON, NOON, 1, 2)
        ]
    assert values(
        spark.read.parquet(str(tmp_path / "job" / "changes")), "batch", "change"
    ) == [(1, "published")]


def test_suspense_account_is_stored_as_one_row(spark, feed, tmp_path):
    receipts = [
        posting(0, "2024-03", 0, 0.01, posted_at=NOON + timedelta(hours=hour))
        for hour in range(9000)
    ]
    sessions_df = feed(track_payment_sessions, collections=receipts)
    assert values(sessions_df, "receipt_count", "total_collected") == [(9000, 90)]
    assert (
        spark.read.parquet(
            *map(str, (tmp_path / "job" / "sessions").rglob("*.parquet"))
        ).count()
        == 1
    )


@pytest.mark.usefixtures("early_merges")
def test_unreported_loan_raises_alert_at_deadline_and_late_row_closes_it(
    spark, feed, tmp_path
):
    def make_row(loan_id, period, loaded_at, status="Active"):
        return loan(loan_id, period, status=status, loaded_at=loaded_at)

    deadline = datetime(2024, 3, 6)
    after_deadline = datetime(2024, 3, 20)
    january_rows = [
        make_row(loan_id, "2024-01", datetime(2024, 2, 1))
        for loan_id in (1, 2, 3, 4, 5)
    ]
    on_time_rows = [
        make_row(2, "2024-02", deadline - ONE_MICROSECOND),
        make_row(3, "2024-01", deadline - ONE_MICROSECOND, "Closed"),
    ]
    assert (
        values(feed(watch_deliveries, loan_portfolio=january_rows + on_time_rows)) == []
    )
    alerts_df = feed(
        watch_deliveries, loan_portfolio=[make_row(4, "2024-02", deadline)]
    )
    assert sorted(values(alerts_df, "loan_id", "closed_at")) == [
        (1, None),
        (4, deadline),
        (5, None),
    ]
    late_rows = [
        make_row(1, "2024-02", after_deadline, "Closed"),
        make_row(4, "2024-02", after_deadline),
        make_row(5, "2024-01", after_deadline, "Closed"),
    ]
    updated_alerts = sorted(values(feed(watch_deliveries, loan_portfolio=late_rows)))
    assert updated_alerts == [
        (1, 2024, 2, deadline, after_deadline),
        (4, 2024, 2, deadline, deadline),
        (5, 2024, 2, deadline, None),
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "job" / "alerts" / "level-0" / "slot-0")
        ).count()
        == 1
    )


def test_each_file_is_ingested_once(spark, feed, tmp_path):
    # The malformed line and the invalid header are synthetic test data.
    valid_header_lines = make_file_lines("a.csv", HEADER, VALID_CSV_LINE, "junk", "")
    invalid_header_lines = make_file_lines(
        "b.csv", "id;month", VALID_CSV_LINE, first_id=11
    )
    feed(ingest_received_files, loan_csv_lines=valid_header_lines)
    audit_df = feed(
        ingest_received_files, loan_csv_lines=valid_header_lines + invalid_header_lines
    )
    assert sorted(values(audit_df)) == [
        ("a.csv", True, 4, 1, 1, 2, 9.25),
        ("b.csv", False, 2, 0, 2, 0, 0),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "job" / "accepted")), "line_id"
    ) == [2]
    assert sorted(
        values(spark.read.parquet(str(tmp_path / "job" / "quarantine")), "line_id")
    ) == [3, 11, 12]


@pytest.mark.usefixtures("early_merges")
def test_ingested_files_are_tracked_without_reading_audit_log(spark, feed, tmp_path):
    lines, audit_counts = [], []
    with patch.object(
        BatchLog, "read", autospec=True, side_effect=BatchLog.read
    ) as read_spy:
        for file_index in range(3):
            lines += make_file_lines(
                f"{file_index}.csv", HEADER, VALID_CSV_LINE, first_id=10 * file_index
            )
            audit_counts.append(
                feed(ingest_received_files, loan_csv_lines=lines).count()
            )
    assert audit_counts == [1, 2, 3] and read_spy.call_count == len(audit_counts)
    assert sorted(
        values(spark.read.parquet(str(tmp_path / "job" / "accepted")), "line_id")
    ) == [1, 11, 21]
