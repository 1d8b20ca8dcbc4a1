"""Reporting job: build the dashboard's JSON document from a folder of CSV tables."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loangauge.jobs.kpi_batch import STANDARD_KPIS, Kpi, Outcome, compute_kpis
from loangauge.jobs.load import load_tables
from loangauge.operators.summaries import (
    EFFICIENCY_COLUMN,
    REPORTING_YEAR,
    kpi_cards,
    mean_efficiency_by,
    par_buckets_latest,
)
from loangauge.session import get_checkpoint_dir
from loangauge.sources.files import Scratch
from loangauge.sources.json_document import (
    JsonMembers,
    to_json_map,
    to_json_object,
    records,
    write_document,
)
from loangauge.sources.parquet import ReportingTables


@dataclass(frozen=True, kw_only=True)
class ReportMeta:
    """Metadata written to the report's ``meta`` section."""

    company: str
    generated: str = field(
        default_factory=lambda: datetime.now()
        .astimezone()
        .isoformat(timespec="seconds")
    )
    data_range: str
    currency: str = "INR Crores"


def run_report(
    spark: SparkSession,
    csv_folder: str,
    path: str,
    meta: ReportMeta,
    year: int = REPORTING_YEAR,
    registry: Mapping[str, Kpi] = STANDARD_KPIS,
) -> list[Outcome]:
    """Load the four CSV tables in ``csv_folder``, write the report to ``path`` and clean up the staged tables."""
    with Scratch(spark, get_checkpoint_dir(spark)) as staging:
        tables = load_tables(spark, csv_folder, staging.path)
        try:
            return write_report(tables, path, meta, year, registry)
        finally:
            tables.drop_views()


def write_report(
    tables: ReportingTables,
    path: str,
    meta: ReportMeta,
    year: int = REPORTING_YEAR,
    registry: Mapping[str, Kpi] = STANDARD_KPIS,
) -> list[Outcome]:
    """Compute the KPIs and their summaries for ``year``, and overwrite the JSON document at ``path``.

    A failed KPI is logged and left empty, as are the summaries derived from it; its outcome records the error.
    """
    outcomes = compute_kpis(tables, registry)
    results = {
        outcome.kpi: outcome.result
        for outcome in outcomes
        if outcome.result is not None
    }
    timeseries = {
        name: records(results[name]) if name in results else [] for name in registry
    }
    efficiency_df = results.get("collection_efficiency")
    summaries = {
        "kpi_cards": to_json_object(kpi_cards(tables.spark, results)),
        f"col_by_product_{year}": _mean_efficiency_by(
            efficiency_df, "product_type", year
        ),
        f"col_by_geo_{year}": _mean_efficiency_by(efficiency_df, "geography", year),
        "par_buckets_latest": (
            to_json_object(par_buckets_latest(results["par"]))
            if "par" in results
            else {}
        ),
        "top5_geo_npa": timeseries.get("top5_geo_npa", []),
    }
    write_document(
        tables.spark,
        {"meta": asdict(meta), "summaries": summaries, "timeseries": timeseries},
        path,
    )
    return outcomes


def _mean_efficiency_by(
    efficiency_df: DataFrame | None, dimension: str, year: int
) -> JsonMembers | dict:
    """Return mean efficiency keyed by ``dimension``. JSON keys cannot be null, so nulls map to the empty string."""
    if efficiency_df is None:
        return {}
    means_df = mean_efficiency_by(
        efficiency_df.fillna({dimension: ""}), dimension, year
    )
    return to_json_map(means_df.orderBy(dimension), dimension, EFFICIENCY_COLUMN)
