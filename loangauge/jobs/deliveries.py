"""Tables updated incrementally from deliveries of new, late and restated loan rows, rewriting only affected months."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge.functions.lending import sum_balance, is_live, is_npa, is_overdue
from loangauge.functions.money import cast_decimals_to_double, crores, pct
from loangauge.functions.months import MONTH_KEYS
from loangauge.operators.book import LOAN_MONTH_KEYS, current_book
from loangauge.schemas import LOAN_PORTFOLIO, build_schema
from loangauge.session import get_checkpoint_dir, create_literal_df
from loangauge.sources.files import Location, Scratch
from loangauge.sources.parquet import read_table_or_empty
from loangauge.sources.stored import (
    BatchLog,
    MergedTable,
    validate_name,
    replace_partitions,
)

log = logging.getLogger(__name__)

# The loan columns required to compute the stored KPIs.
KPI_COLUMNS = build_schema(
    *(
        LOAN_PORTFOLIO[name]
        for name in (
            *LOAN_MONTH_KEYS,
            "loaded_at",
            "status",
            "outstanding_amount",
            "dpd_bucket",
        )
    )
)


@contextmanager
def quarterly_deliveries(loans: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Split a backlog of loan rows into one delivery per calendar quarter of ``loaded_at``, oldest first.

    The rows are written to a partitioned staging directory in one pass, so each delivery scans only its own
    files. The directory is deleted when the ``with`` block exits.
    """
    spark = loans.sparkSession
    partition_columns = {
        "of_year": F.year("loaded_at"),
        "quarter": F.quarter("loaded_at"),
    }
    with Scratch(spark, get_checkpoint_dir(spark)) as staging_dir:
        loans.withColumns(partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(staging_dir.path)
        yield {
            f"{year:04d}-Q{quarter}": read_table_or_empty(
                spark,
                f"{staging_dir.path}/of_year={year}/quarter={quarter}",
                loans.schema,
            )
            for year, quarter in sorted(staging_dir.partitions(list(partition_columns)))
        }


def get_loan_book_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the loan book table, partitioned by month, whose upserts keep the most recently loaded row per key.

    Merges are idempotent, and the result does not depend on the order of the deliveries.
    """
    return MergedTable(
        spark,
        folder,
        LOAN_PORTFOLIO,
        MONTH_KEYS,
        combine=current_book,
        key=LOAN_MONTH_KEYS,
    )


@dataclass(frozen=True)
class IncrementalKpiTable:
    """Monthly portfolio size, gross NPA and portfolio at risk for the current book, stored at ``<folder>/figures``.

    Each delivery is written to a log partitioned by month, and the affected months are recomputed from the log.
    No deltas are applied in place, so an interrupted refresh is safe to retry.
    """

    spark: SparkSession
    folder: str

    def refresh(self, delivery_id: str | int, rows: DataFrame) -> bool:
        """Process a delivery and return True, or return False if ``delivery_id`` was already processed."""
        done_marker = Location(
            self.spark, f"{self.folder}/done/{validate_name(delivery_id)}"
        )
        if done_marker.exists():
            log.info("Delivery %s is done already", delivery_id)
            return False
        delivery_log = BatchLog(
            self.spark, f"{self.folder}/deliveries", KPI_COLUMNS, MONTH_KEYS
        )
        delivery_log.write(delivery_id, rows)
        affected_months = delivery_log.partitions(delivery_id)
        affected_df = delivery_log.read_partitions(affected_months)
        replace_partitions(
            _compute_monthly_kpis(current_book(affected_df)),
            f"{self.folder}/figures",
            MONTH_KEYS,
        )
        done_marker.write_text(f"{len(affected_months)} months refreshed\n")
        log.info("Delivery %s refreshed %d months", delivery_id, len(affected_months))
        return True

    def read(self) -> DataFrame:
        schema = _compute_monthly_kpis(
            create_literal_df(self.spark, KPI_COLUMNS)
        ).schema
        return read_table_or_empty(self.spark, f"{self.folder}/figures", schema)


def _compute_monthly_kpis(book: DataFrame) -> DataFrame:
    live_balance = sum_balance(is_live())
    return cast_decimals_to_double(
        book.groupBy(MONTH_KEYS).agg(
            F.count_if(is_live()).alias("live_loans"),
            crores(live_balance).alias("aum_crores"),
            pct(sum_balance(is_npa()), live_balance).alias("gnpa_pct"),
            pct(sum_balance(is_live() & is_overdue()), live_balance).alias(
                "par_30_pct"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
