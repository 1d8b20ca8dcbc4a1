"""Sliding-window totals of amounts due and collected, from the stream of postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.money import cast_decimals_to_double, total
from loangauge.operators.kpis import efficiency_columns
from loangauge.streaming.running import (
    RunningJob,
    Trigger,
    publish_each_batch,
    state_on_disk,
)


def track_collection_windows(
    postings: DataFrame, folder: str, trigger: Trigger = None, days: int = 7
) -> RunningJob:
    """Publish totals of deduplicated postings over sliding windows of ``days`` calendar days after each batch.

    Duplicates can arrive at any time, so there is no watermark and every posting stays in the on-disk
    state store. Postings are pre-aggregated by day, and only the daily totals are exploded into windows.
    """

    def aggregate_windows(daily_totals: DataFrame) -> DataFrame:
        return cast_decimals_to_double(
            daily_totals.withColumn(
                "days_back", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
            )
            .groupBy(F.date_sub("day", "days_back").alias("window_start"))
            .agg(
                total("postings").alias("posting_count"),
                *efficiency_columns(total("due"), total("collected"))
            )
        )

    daily_totals = (
        postings.dropDuplicates()
        .withColumnsRenamed({"amount_due": "due", "amount_collected": "collected"})
        .groupBy(F.col("posted_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("postings"),
            F.sum("due").alias("due"),
            F.sum("collected").alias("collected"),
        )
    )
    with state_on_disk(postings.sparkSession):
        return publish_each_batch(daily_totals, folder, aggregate_windows, trigger)
