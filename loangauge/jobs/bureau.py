"""Credit bureau export job: write each borrower's loan histories as one nested submission per year."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.money import total
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    current_book,
    get_latest_month,
    monthly_postings,
    observe_latest_month,
)
from loangauge.operators.joins import lookup_join, stack
from loangauge.operators.ordering import with_row_number
from loangauge.schemas import TOTAL
from loangauge.session import materialize
from loangauge.sources.editions import Edition, new_edition
from loangauge.sources.submissions import (
    MONTH_SCHEMAS_BY_VERSION,
    LATEST_SCHEMA_VERSION,
    read_submissions,
    flatten_submissions,
    write_submissions,
)

log = logging.getLogger(__name__)

BORROWER_YEAR_KEYS = ["year", "customer_id"]
LOANS_PER_RECORD = 100


def export_to_bureau(
    loans: DataFrame,
    collections: DataFrame,
    folder: str,
    loans_per_record: int = LOANS_PER_RECORD,
) -> Edition:
    """Publish a new edition in ``folder`` with ``submissions``, rejected rows (``set_aside``) and a yearly ``report``.

    The latest year uses the latest schema version and earlier years use the first. A loan-year is rejected
    if ``customer_id`` is null in all its months. Report counts come from reading the written files back.
    """
    last_month = F.element_at("months", -1).month
    observed_df, observation = observe_latest_month(
        build_yearly_histories(loans, collections).withColumn("month", last_month)
    )
    histories = materialize(observed_df.drop("month"))
    has_borrower = F.col("customer_id").isNotNull()
    version = F.when(
        F.col("year") == get_latest_month(observation).year, LATEST_SCHEMA_VERSION
    ).otherwise(min(MONTH_SCHEMAS_BY_VERSION))
    records = batch_loans_into_records(
        histories.filter(has_borrower), loans_per_record
    ).withColumn("schema_version", version)
    with new_edition(loans.sparkSession, folder) as edition:
        write_submissions(records, _submissions_path(edition))
        edition.write(
            "set_aside",
            histories.filter(~has_borrower).select(
                "loan_id", "year", F.inline("months")
            ),
        )
        report = edition.write(
            "report",
            _summarise_records(
                read_submissions(edition.spark, _submissions_path(edition))
            ),
        )
    for submission in sorted(report.collect()):
        log.info(
            "Submission %d, version %d: %d records, %d loans, %d loan-months",
            *submission,
        )
    return edition


def exported_months(edition: Edition) -> DataFrame:
    """Read an edition's submissions across all schema versions and flatten them to one row per loan and month."""
    return flatten_submissions(
        read_submissions(edition.spark, _submissions_path(edition))
    )


def build_yearly_histories(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Group the current book by loan and year into a sorted ``months`` array and the latest non-null ``customer_id``."""
    month_struct = F.struct(*MONTH_SCHEMAS_BY_VERSION[LATEST_SCHEMA_VERSION].names)
    return (
        current_book(loans)
        .join(monthly_postings(collections), LOAN_MONTH_KEYS, "left")
        .withColumn("amount_collected", F.zeroifnull("amount_collected").cast(TOTAL))
        .groupBy("loan_id", "year")
        .agg(
            F.max_by(
                "customer_id", F.when(F.col("customer_id").isNotNull(), F.col("month"))
            ).alias("customer_id"),
            F.sort_array(F.collect_list(month_struct)).alias("months"),
        )
    )


def batch_loans_into_records(
    histories: DataFrame, loans_per_record: int = LOANS_PER_RECORD
) -> DataFrame:
    """Batch each borrower-year's loans, in ascending id order, into records with a 1-based ``part_no``.

    Row numbers are computed only for borrowers who need multiple records, and the numbering is distributed,
    so no task collects more than one record's loans into a group. ``histories`` is scanned multiple times.
    """
    large_groups = (
        histories.groupBy(BORROWER_YEAR_KEYS)
        .count()
        .filter(F.col("count") > loans_per_record)
    )
    joined_df = lookup_join(histories, large_groups, BORROWER_YEAR_KEYS)
    is_small_group = F.col("count").isNull()
    numbered_df = stack(
        [
            joined_df.filter(is_small_group),
            with_row_number(
                joined_df.filter(~is_small_group), ["loan_id"], BORROWER_YEAR_KEYS
            ),
        ]
    )
    part_no = F.expr(f"int(zeroifnull(position) div {loans_per_record:d}) + 1").alias(
        "part_no"
    )
    loans = F.sort_array(F.collect_list(F.struct("loan_id", "months")))
    return numbered_df.groupBy(*BORROWER_YEAR_KEYS, part_no).agg(loans.alias("loans"))


def _submissions_path(edition: Edition) -> str:
    return f"{edition.path}/submissions"


def _summarise_records(records: DataFrame) -> DataFrame:
    return records.groupBy("year", "schema_version").agg(
        F.count("*").alias("records"),
        total(F.size("loans")).alias("loans"),
        total(F.size(F.flatten("loans.months"))).alias("loan_months"),
    )
