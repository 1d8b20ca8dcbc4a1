"""Strict CSV reader that splits each file across tasks, even if quoted fields contain line breaks.

Files are read in blocks of lines. A multiline record spans from a line with an odd number of quotes to the next
such line, at any distance. The first pass validates the files and extracts fragments (lines that are not complete
records); only those are shuffled for reassembly. The second pass parses the remaining lines without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loangauge.operators.joins import split_by_bloom_filter, stack
from loangauge.operators.ordering import aggregate_preceding_rows
from loangauge.session import write_and_count, materialize, pin_plan
from loangauge.sources.csv_lines import parse_records, with_file_metadata

BLOCK_KEY = ["file_name", "block_start"]


class MalformedCsvError(ValueError):
    """A CSV table is incomplete, has an unexpected header, or has a row that does not match the header."""


def read_csv_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder, skipping blank lines and repeated headers. Row order is not preserved.

    Malformed input is never repaired. An invalid header or unclosed quote raises immediately. A record with the
    wrong structure, a value its column type cannot represent exactly, or a missing key fails at query execution.
    Both kinds of error include the file name.
    """
    header = ",".join(schema.names)
    lines = with_file_metadata(spark.read.text(path, lineSep="\n"))
    numbered_lines = pin_plan(
        lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    is_fragment = _has_odd_quote_count() | (_count_occurrences(",") < len(schema) - 1)
    block_summary = pin_plan(_summarize_blocks(numbered_lines, is_fragment, header))
    records = (
        _merge_multiline_records(numbered_lines, is_fragment, block_summary)
        if _validate_and_detect_multiline(block_summary, header)
        else lines
    )
    line_without_cr = F.expr(
        "if(endswith(raw_line, '\\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    data_records = records.filter(
        ~F.col("raw_line").isin("", "\r", header, f"{header}\r")
    )
    parsed_df = parse_records(
        data_records.withColumn("raw_line", line_without_cr), schema
    )
    parse_error = F.raise_error(
        F.format_string(
            "%s has a record of bad %s: %.200s", "file_name", "fault", "raw_line"
        )
    )
    # Use a generator so the check runs once per record, regardless of column pruning.
    validated_df = parsed_df.withColumn(
        "fault", F.explode(F.array(F.when(F.col("fault").isNotNull(), parse_error)))
    )
    return validated_df.select(*schema.names)


def _count_occurrences(char: str) -> Column:
    return F.octet_length("raw_line") - F.octet_length(
        F.replace("raw_line", F.lit(char))
    )


def _has_odd_quote_count() -> Column:
    """Return whether a line has an odd number of quotes."""
    return F.col("raw_line").contains('"') & (_count_occurrences('"') % 2 == 1)


def _summarize_blocks(lines: DataFrame, is_fragment: Column, header: str) -> DataFrame:
    """Return one row per fragment, plus one row with a null ``line_id`` for each block's remaining lines.

    ``first``, ``last`` and ``first_header`` hold the IDs of each group's first line, last line and first header.
    """
    fragment_cols = (
        F.when(is_fragment, F.col(name)).alias(name) for name in ("line_id", "raw_line")
    )
    is_header = F.col("raw_line").isin(header, f"{header}\r")
    return lines.groupBy(*BLOCK_KEY, *fragment_cols).agg(
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
        F.min(F.when(is_header, F.col("line_id"))).alias("first_header"),
    )


def _validate_and_detect_multiline(block_summary: DataFrame, header: str) -> bool:
    """Whether any record spans lines, once every file is known to start with the header and to close its quotes."""
    first_line_id, first_header_id = (
        F.min(F.when(F.col("block_start") == 0, F.col(name)))
        for name in ("first", "first_header")
    )
    file_stats = block_summary.groupBy("file_name").agg(
        first_line_id.eqNullSafe(first_header_id).alias("is_headed"),
        F.count_if(_has_odd_quote_count()).alias("edges"),
    )
    worst_file = file_stats.orderBy(
        "is_headed", F.desc(F.col("edges") % 2), F.desc("edges")
    ).first()
    if worst_file and not worst_file.is_headed:
        raise MalformedCsvError(
            f"{worst_file.file_name} does not start with the header {header}"
        )
    if worst_file and worst_file.edges % 2:
        raise MalformedCsvError(
            f"{worst_file.file_name} has a quote that is never closed"
        )
    return bool(worst_file and worst_file.edges)


def _merge_multiline_records(
    lines: DataFrame, is_fragment: Column, block_summary: DataFrame
) -> DataFrame:
    """Reassemble multiline records, returning one ``raw_line`` per record.

    Most lines of a multiline record can be detected by an odd number of quotes or too few commas. Only lines
    inside a quoted field that look like complete records need to be looked up by ``line_id``.
    """
    assigned_fragments = materialize(_assign_fragments_to_records(block_summary))
    quoted_lines, quoted_line_count = write_and_count(
        _find_lines_inside_quotes(assigned_fragments), materialize
    )
    complete_lines = lines.filter(~is_fragment)
    fragments = assigned_fragments.filter("line_id IS NOT NULL").select(
        *lines.columns, "record"
    )
    if quoted_line_count:
        candidates, complete_lines = split_by_bloom_filter(
            complete_lines, quoted_lines, "line_id"
        )
        fragments = stack(
            [fragments, materialize(candidates.join(quoted_lines, "line_id", "left"))]
        )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block_start", "line_id", "raw_line"))
    ).raw_line
    grouped_fragments = fragments.filter("record IS NOT NULL").groupBy(
        "file_name", "record"
    )
    record_dfs = [
        complete_lines,
        fragments.filter("record IS NULL"),
        grouped_fragments.agg(F.array_join(sorted_lines, "\n").alias("raw_line")),
    ]
    return stack(df.select("file_name", "raw_line") for df in record_dfs)


def _assign_fragments_to_records(block_summary: DataFrame) -> DataFrame:
    """Assign each fragment a per-file ``record`` index, or null if it is not part of a multiline record.

    ``stays_open`` marks whether the record continues after the fragment. The summary row for a block's
    remaining lines sorts before its fragments.
    """
    flagged_df = block_summary.withColumn(
        "edge", _has_odd_quote_count().eqNullSafe(True).cast("int")
    )
    cumulative_df = aggregate_preceding_rows(
        flagged_df,
        ["file_name"],
        ["line_id"],
        F.col("block_start"),
        F.sum,
        {"earlier": "edge"},
    )
    return cumulative_df.fillna({"earlier": 0}).selectExpr(
        "*",
        "(earlier + edge) % 2 = 1 AS stays_open",
        "if(earlier % 2 + edge > 0, earlier div 2, NULL) AS record",
    )


def _find_lines_inside_quotes(assigned_fragments: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``record`` of each non-fragment line inside a quoted field."""
    block_window = Window.partitionBy(BLOCK_KEY)
    last_complete_line_id = F.max(
        F.when(F.col("line_id").isNull(), F.col("last")).otherwise(-1)
    ).over(block_window)
    gaps = assigned_fragments.withColumns(
        {
            "gap_start": F.coalesce(F.col("line_id") + 1, "first"),
            "gap_end": F.least(
                F.lead("line_id").over(block_window.orderBy("line_id")) - 1,
                last_complete_line_id,
            ),
        }
    )
    quoted_gaps = gaps.filter("stays_open AND gap_start <= gap_end")
    return quoted_gaps.select(
        "record", F.explode(F.sequence("gap_start", "gap_end")).alias("line_id")
    )
