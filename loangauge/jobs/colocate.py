"""Bucket the two large tables once so that repeated analyses of the same data avoid shuffles."""

from pyspark.sql import DataFrame

from loangauge.operators.book import LOAN_MONTH_KEYS, current_book, monthly_postings
from loangauge.operators.spreading import BUCKETED_KEY
from loangauge.session import run_in_parallel


def write_bucketed_tables(
    loans: DataFrame, collections: DataFrame, name: str, folder: str, buckets: int
) -> list[DataFrame]:
    """Save the current book and monthly postings as catalog tables bucketed by ``loan_id``, and return both.

    Any analysis of the current book can use them in place of the raw rows, making per-loan windows and joins
    shuffle-free. Only a window after the full outer join in ``join_loans_and_postings`` still shuffles, once
    instead of four times. Buckets are not prone to skew because each loan has one row per month.

    The tables are named ``<name>_book`` and ``<name>_postings`` and must not already exist.
    """
    spark = loans.sparkSession

    def write_table(df: DataFrame, table_name: str) -> DataFrame:
        df = df.withMetadata("loan_id", {BUCKETED_KEY: True})
        writer = (
            df.repartition(buckets, "loan_id")
            .write.bucketBy(buckets, "loan_id")
            .sortBy(*LOAN_MONTH_KEYS)
        )
        writer.saveAsTable(table_name, format="parquet", path=f"{folder}/{table_name}")
        return spark.table(table_name)

    return run_in_parallel(
        spark,
        lambda: write_table(current_book(loans), f"{name}_book"),
        lambda: write_table(monthly_postings(collections), f"{name}_postings"),
    )
