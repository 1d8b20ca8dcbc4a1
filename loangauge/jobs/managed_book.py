"""Consolidation job: combine own loans, the purchased pool and co-lender files into one managed book."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import sum_balance, balance_pct, is_live, is_npa
from loangauge.functions.money import cast_decimals_to_double, crores, total
from loangauge.functions.months import MONTH_KEYS
from loangauge.operators.book import LOAN_MONTH_KEYS, current_book
from loangauge.operators.derivations import build_tape_tables
from loangauge.operators.joins import stack
from loangauge.operators.kpis import par_columns
from loangauge.operators.ordering import top_n_per_group
from loangauge.schemas import COUNT, LOAN_RECORDS, TEXT, build_schema
from loangauge.session import create_literal_df
from loangauge.sources.csv_lines import accepted_records, validate_lines, rejected_lines
from loangauge.sources.editions import Edition, new_edition

log = logging.getLogger(__name__)

SOURCES = OWN, PURCHASED, PARTNER = "own", "purchased", "partner"
ALL_SOURCES = "all"


def consolidate_book(
    loans: DataFrame, tape: DataFrame, partner_lines: DataFrame, folder: str
) -> Edition:
    """Publish a new edition in ``folder`` with the ``book``, ``kpis``, ``rejected`` and ``report`` tables.

    The report lists the row count and rejected line count of every source, including empty ones.
    """
    validated_df = validate_lines(partner_lines)
    with new_edition(loans.sparkSession, folder) as edition:
        book_df = edition.write(
            "book",
            build_managed_book(loans, tape, accepted_records(validated_df)),
            MONTH_KEYS,
        )
        rejected_count = edition.write("rejected", rejected_lines(validated_df)).count()
        report_df = edition.write(
            "report",
            _summarise_by_source(
                edition.write("kpis", compute_kpis_by_source(book_df)), rejected_count
            ),
        )
    for row in sorted(report_df.collect()):
        log.info("Source %s: %d rows, %d lines rejected", *row)
    return edition


def build_managed_book(
    loans: DataFrame, tape: DataFrame, partner_records: DataFrame
) -> DataFrame:
    """Return one row per ``source``, loan and month. Loan ids are scoped to their source.

    Own loans are deduplicated to the latest-loaded version, and partner records to the last line received.
    """
    books_by_source = {
        OWN: current_book(loans),
        PURCHASED: build_tape_tables(tape)["loan_portfolio"],
        PARTNER: top_n_per_group(
            partner_records, LOAN_MONTH_KEYS, [F.desc("line_id")], 1
        ),
    }
    return stack(
        df.select(*LOAN_RECORDS.names, F.lit(source).alias("source"))
        for source, df in books_by_source.items()
    )


def compute_kpis_by_source(book_df: DataFrame) -> DataFrame:
    """Compute monthly book size, gross NPA and portfolio at risk, per source and across all sources."""
    rollup_df = book_df.groupBy(
        *MONTH_KEYS,
        "source",
        F.when(is_live(), F.col("status")).alias("status"),
        "dpd_bucket",
    ).agg(
        F.count("*").alias("rows"), sum_balance(is_live()).alias("outstanding_amount")
    )
    return cast_decimals_to_double(
        rollup_df.withColumn("source", F.explode(F.array("source", F.lit(ALL_SOURCES))))
        .groupBy(*MONTH_KEYS, "source")
        .agg(
            total("rows").alias("row_count"),
            total("rows", is_live()).alias("live_loans"),
            crores(sum_balance()).alias("aum_crores"),
            balance_pct(is_npa()).alias("gnpa_pct"),
            *par_columns(),
        )
    )


def _summarise_by_source(kpis_df: DataFrame, rejected_count: int) -> DataFrame:
    rejected_by_source = [
        (source, rejected_count if source == PARTNER else 0) for source in SOURCES
    ]
    combined_df = stack(
        [
            create_literal_df(
                kpis_df.sparkSession,
                build_schema(source=TEXT, rejected_lines=COUNT),
                rejected_by_source,
            ),
            kpis_df,
        ]
    )
    sum_exprs = (total(name).alias(name) for name in ("row_count", "rejected_lines"))
    return (
        combined_df.filter(F.col("source") != ALL_SOURCES)
        .groupBy("source")
        .agg(*sum_exprs)
    )
