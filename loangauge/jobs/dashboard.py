"""Build the monthly table that feeds all of the dashboard's trend charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.months import MONTH_KEYS, period
from loangauge.operators import kpis
from loangauge.operators.joins import stack
from loangauge.operators.receivables import collection_trend
from loangauge.operators.series import sort_by_month
from loangauge.session import materialize
from loangauge.sources.parquet import ReportingTables, publish


def publish_dashboard_feed(tables: ReportingTables, path: str) -> DataFrame:
    """Overwrite the feed at ``path`` with one row per month found in any table; metrics without source data are null."""
    rollup = materialize(kpis.monthly_rollup(tables.loan_portfolio))
    profit_loss_columns = (
        "nii_crores",
        "opex_crores",
        "provisions_crores",
        "pat_crores",
        "cost_to_income_pct",
    )
    metrics_df = stack(
        [
            kpis.aum_trend(rollup).select(*MONTH_KEYS, "aum_crores"),
            kpis.disbursement_growth(rollup).select(
                *MONTH_KEYS, "disbursement_crores", "mom_growth_pct"
            ),
            kpis.par(rollup, buckets=()).select(
                *MONTH_KEYS, "par_30_pct", "par_60_pct", "par_90_pct"
            ),
            tables.risk_metrics.select(
                *MONTH_KEYS,
                "gnpa_pct",
                "nnpa_pct",
                "pcr_pct",
                "car_pct",
                "cost_of_funds"
            ),
            collection_trend(tables.collections).select(
                *MONTH_KEYS, "collection_efficiency_pct"
            ),
            kpis.cost_to_income(tables.profit_loss).select(
                *MONTH_KEYS, *profit_loss_columns
            ),
            kpis.nim(tables.profit_loss, rollup).select(
                *MONTH_KEYS, "nim_annualised_pct"
            ),
        ]
    )
    agg_exprs = (
        F.max(name).alias(name) for name in metrics_df.columns if name not in MONTH_KEYS
    )
    return publish(
        sort_by_month(metrics_df.groupBy(MONTH_KEYS).agg(period(), *agg_exprs)), path
    )
