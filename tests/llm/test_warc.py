"""Test writing and reading WARC archives, using synthetic pages and simulated file corruption."""

import base64
import hashlib
import io
import shutil
import uuid
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PySparkException

from loangauge.llm import queries
from loangauge.llm.seekable import SeekableReader, SeekableWriter
from loangauge.llm.warc import write_archive
from loangauge.llm.warc_records import format_record, parse_records
from tests.llm.support import (
    to_multiset,
    with_conflicting_columns,
    prose,
    table,
    write_folder,
)
from tests.support import values

PAGES = [
    (n, f"http://a.example/{n}", f"<p>{prose(n % 40, 60)} é</p>") for n in range(60)
]


@pytest.fixture
def archive(spark, tmp_path):
    return write_archive(
        table(spark, "pages", PAGES).coalesce(1), str(tmp_path), frame_bytes=4000
    )


def test_seek_table_follows_zstd_seekable_format():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=4, level=3)
    assert [writer.append(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    content = buffer.getvalue()
    assert content[-33:-25] == bytes.fromhex("5e2a4d18 19000000")
    assert content[-9:] == bytes.fromhex("02000000 00 b1ea928f")
    assert [SeekableReader(buffer).frame(frame_index) for frame_index in (1, 0)] == [
        b"f",
        b"abcde",
    ]
    for truncated in (content[:-1], b""):
        with pytest.raises(ValueError):
            SeekableReader(io.BytesIO(truncated))


def test_corrupted_payload_fails_digest_check():
    record = format_record(
        {"record_id": "urn:x", "page_id": 1, "url": "http://a/", "payload": b"right"},
        None,
        "2024",
    )
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(record.replace(b"right", b"wrong")))


def test_bundle_is_standard_zstd_and_index_locates_each_record(archive, tmp_path):
    (bundle_path,) = (tmp_path / "bundles").iterdir()
    with zstandard.open(bundle_path) as stream:
        assert stream.read().count(b"WARC/1.1\r\n") == len(PAGES)
    reader = SeekableReader(io.BytesIO(bundle_path.read_bytes()))
    index_rows = archive.index().collect()
    assert (
        1
        < len({row.frame for row in index_rows})
        < len(index_rows)
        == len({uuid.UUID(row.record_id) for row in index_rows})
    )
    for row in index_rows:
        (record,) = parse_records(
            reader.frame(row.frame)[row.offset : row.offset + row.length]
        )
        assert (record["record_id"], record["payload"] is None) == (
            row.record_id,
            row.page_id < 20,
        )


def test_fetch_reads_only_required_frames(archive, tmp_path):
    (bundle_path,) = (tmp_path / "bundles").iterdir()
    bundle_path.write_bytes(bytes(20) + bundle_path.read_bytes()[20:])
    fetched_df = archive.fetch(archive.index().filter("page_id = 58"))
    assert values(fetched_df, "url", "payload") == [
        (PAGES[58][1], PAGES[58][2].encode())
    ]
    with pytest.raises(PySparkException):
        archive.records().collect()


def test_ignores_orphaned_bundles_from_failed_task_attempts(archive, tmp_path):
    (bundle_path,) = (tmp_path / "bundles").iterdir()
    shutil.copy(bundle_path, bundle_path.with_name("finished-but-lost.warc.zst"))
    bundle_path.with_name("unfinished.warc.zst").write_bytes(
        bundle_path.read_bytes()[:100]
    )
    assert to_multiset(archive.pages(), "page_id", "url", "payload") == {
        (n, url, html.encode()): 1 for n, url, html in PAGES
    }


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(PySparkException, match="already exists"):
        write_archive(table(spark, "pages", []), archive.folder)


def test_edge_case_rows_round_trip(spark, tmp_path):
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    long_text = prose(1, 400_000)
    rows = [
        (None, None, nested_record),
        (1, "http://a/\r\nX: é", nested_record),
        (2, "", None),
        (3, "u", ""),
        *[(4, "u", long_text)] * 2,
    ]
    pages_df = with_conflicting_columns(table(spark, "pages", rows))
    captured_at = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    restored_df = write_archive(
        pages_df, str(tmp_path / "with space"), captured_at, min_revisit_bytes=1
    ).pages()
    assert to_multiset(
        restored_df, "page_id", "url", "payload", "record_type", "original_page_id"
    ) == {
        (None, None, nested_record.encode(), "revisit", 1): 1,
        (1, "http://a/%0D%0AX:%20%C3%A9", nested_record.encode(), "response", None): 1,
        (2, None, b"", "response", None): 1,
        (3, "u", b"", "response", None): 1,
        (4, "u", long_text.encode(), "response", None): 2,
    }
    assert set(values(restored_df, "captured_at")) == {"2024-05-01T12:00:00Z"}


def test_archived_pages_query_reports_full_payload_metadata_and_revisit_targets(
    spark, tmp_path
):
    rows = [*PAGES, (70, None, None), (71, None, "")]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}

    def build_expected_row(page_id, payload):
        type_and_target = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_target,
        )

    result_df = queries.archived_pages(spark, write_folder(tmp_path, pages=rows))
    assert to_multiset(result_df) == {
        build_expected_row(*page): 1 for page in payloads.items()
    }
