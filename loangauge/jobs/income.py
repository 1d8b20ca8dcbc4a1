"""Income recognition job: build the per-loan interest ledger and reconcile it with the company's accounts."""

from loangauge.functions.months import MONTH_KEYS
from loangauge.operators.interest import (
    reconcile_interest_income,
    build_interest_ledger,
)
from loangauge.sources.editions import Edition, new_edition
from loangauge.sources.parquet import ReportingTables


def recognise_income(tables: ReportingTables, output_dir: str) -> Edition:
    """Publish a new edition in ``output_dir`` with the month-partitioned ``ledger`` and its ``reconciliation``."""
    with new_edition(tables.spark, output_dir) as edition:
        ledger = edition.write(
            "ledger",
            build_interest_ledger(tables.loan_portfolio, tables.collections),
            MONTH_KEYS,
        )
        edition.write(
            "reconciliation",
            reconcile_interest_income(ledger, tables.risk_metrics, tables.profit_loss),
        )
    return edition
