"""Read and write web archives as seekable Zstandard bundles with random access to individual records.

An archive is a directory. ``bundles/`` contains ``.warc.zst`` files, each made of independently compressed
frames of records followed by a seek table. ``index/`` is a Parquet table that maps each record ID to its
bundle, frame and offset within the frame.

Each task attempt writes a uniquely named bundle, and Spark commits the index rows of only one attempt.
All reads go through the index, so orphaned files from lost executors are never read. Executors access the
directory through PyArrow file systems.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge.llm.batches import map_rows, repartition_by_keys
from loangauge.llm.frames import digest, sparse_lookup_join
from loangauge.llm.seekable import SeekableReader, SeekableWriter
from loangauge.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    format_record,
    parse_records,
)
from loangauge.operators.joins import lookup_join
from loangauge.session import materialize
from loangauge.sources.files import Location

INDEX_SCHEMA = "record_id string, record_type string, page_id long, bundle string, frame int, offset long, length long"


@dataclass(frozen=True)
class WarcArchive:
    """Reader for an archive written to ``folder`` by ``write_archive``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return the index of record locations."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Return all records as stored, reading frames in parallel. Revisit records have no ``payload``."""
        frames = self.index().select("bundle", "frame").distinct()
        return self._read(frames.withColumn("offsets", F.lit(None).cast("array<long>")))

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by the ``record_id`` column, decompressing only the frames that contain them."""
        return self._read_at(
            self.index().join(record_ids.select("record_id").distinct(), "record_id")
        )

    def pages(self) -> DataFrame:
        """Return all records with ``payload`` resolved. For revisits, ``original_page_id`` is the page that stores it."""
        revisits_df = materialize(
            self._read_at(self.index().filter(F.col("record_type") == REVISIT)).drop(
                "payload"
            )
        )
        originals_df = (
            self.fetch(revisits_df.select(F.col("refers_to").alias("record_id")))
            .selectExpr(
                "record_id AS refers_to", "page_id AS original_page_id", "payload"
            )
            .dropDuplicates(["refers_to"])
        )
        responses_df = self.records().filter(F.col("record_type") == RESPONSE)
        return responses_df.unionByName(
            lookup_join(revisits_df, originals_df, ["refers_to"]),
            allowMissingColumns=True,
        )

    def _read_at(self, locations_df: DataFrame) -> DataFrame:
        return self._read(
            locations_df.groupBy("bundle", "frame").agg(
                F.collect_list("offset").alias("offsets")
            )
        )

    def _read(self, frames: DataFrame) -> DataFrame:
        read_partition = partial(_read_frames, _bundles_uri(self.spark, self.folder))
        return map_rows(
            repartition_by_keys(frames, "bundle", "frame"),
            read_partition,
            RECORD_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 512 * 1024,
    level: int = 3,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> WarcArchive:
    """Write one record per row to a new archive, with the UTF-8 HTML as its payload (empty if null).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer ``page_id`` is
    stored as a response and the others as revisit records. Null IDs rank lowest, and ties go to the greater URL.
    Record IDs are derived from the page ID, URL and payload, so duplicate rows produce identical records.

    Spaces, control characters and non-ASCII characters in URLs are percent-encoded, and a null or empty URL reads
    back as null. Records are timestamped with ``captured_at`` (default: now). Fails if ``folder`` already contains
    an archive. Pages are never truncated, other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    keyed_df = (
        pages.select(F.col(page_id).cast("long"), F.make_valid_utf8(url), payload)
        .toDF("page_id", "url", "payload")
        .withColumn("key", digest("payload"))
        .withColumn("record_id", _record_id())
    )
    originals_df = (
        keyed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("page_id", "url", "record_id")).alias("original"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    records_df = (
        sparse_lookup_join(keyed_df, originals_df, "key")
        .withColumn("original", original)
        .drop("key")
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundle, _bundles_uri(spark, folder), date, frame_bytes, level
    )
    map_rows(records_df, write_partition, INDEX_SCHEMA).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/index")
    return WarcArchive(spark, folder)


def _record_id() -> Column:
    """Build a version 8 UUID from a SHA-256 of the page ID, URL and payload digest."""
    page_hash = F.sha2(F.to_json(F.struct("page_id", "url", "key")), 256)
    return F.regexp_replace(
        page_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _bundles_uri(spark: SparkSession, folder: str) -> str:
    """Return the bundles directory URI for PyArrow, which uses the ``s3`` scheme instead of Hadoop's ``s3a``."""
    return re.sub("^s3a:", "s3:", Location(spark, f"{folder}/bundles").uri())


def _write_bundle(
    uri: str, date: str, frame_bytes: int, level: int, pages: Iterator[dict]
) -> Iterator[dict]:
    first_page = next(pages, None)
    if first_page is None:
        return
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as file:
        writer = SeekableWriter(file, frame_bytes, level)
        for page in chain([first_page], pages):
            record = format_record(page, page["original"], date)
            frame, offset = writer.append(record)
            yield {
                "record_id": page["record_id"],
                "record_type": REVISIT if page["original"] else RESPONSE,
                "page_id": page["page_id"],
                "bundle": bundle,
                "frame": frame,
                "offset": offset,
                "length": len(record),
            }
        writer.finish()


def _read_frames(uri: str, frames: Iterator[dict]) -> Iterator[dict]:
    """Yield the records at each frame's ``offsets``, or all of its records if ``offsets`` is null."""
    fs, folder = FileSystem.from_uri(uri)
    for bundle, bundle_frames in groupby(frames, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for location in bundle_frames:
                content = reader.frame(location["frame"])
                if location["offsets"] is None:
                    yield from parse_records(content)
                else:
                    yield from (
                        next(parse_records(content, offset))
                        for offset in location["offsets"]
                    )
