"""A six-loan portfolio, small enough that every expected value in the tests was calculated by hand."""

from loangauge.sources.parquet import ReportingTables
from tests.support import make_monthly_row, loan, posting, table

ROWS = {
    "loan_portfolio": [
        loan(1, "2024-01", 800, "Active", 0, emi_amount=26.57),
        loan(
            2,
            "2024-01",
            200,
            "NPA",
            90,
            disbursed_amount=250,
            geography="Rural",
            emi_amount=0,
        ),
        loan(
            3,
            "2024-01",
            0,
            "Closed",
            30,
            disbursed_amount=750,
            product_type="Vehicle",
            emi_amount=0,
        ),
        loan(
            4,
            "2024-02",
            300.5,
            "Active",
            45,
            disbursed_amount=400,
            product_type="Vehicle",
            emi_amount=9.98,
        ),
        loan(
            5,
            "2024-02",
            200,
            "NPA",
            360,
            disbursed_amount=600,
            product_type="Personal",
            geography="Tier1",
        ),
        loan(
            6,
            "2024-04",
            90,
            "Written-off",
            180,
            disbursed_amount=1500,
            product_type="Business",
            geography="Tier2",
        ),
    ],
    "collections": [
        posting(1, "2024-01", 26.57, 26.57),
        posting(2, "2024-01", 7, 3.5),
        posting(4, "2024-02", 9.98, 9),
        posting(5, "2024-02", 0, 0),
        posting(9, "2024-02", 5, 5),
    ],
    "profit_loss": [
        make_monthly_row(
            "2024-01",
            net_interest_income=0.2,
            opex=0.08,
            provisions=0.04,
            pat=0.06,
            net_margin=30,
        ),
        make_monthly_row(
            "2024-02",
            net_interest_income=0,
            opex=0.05,
            provisions=0.06,
            pat=-0.11,
            net_margin=0,
        ),
        make_monthly_row(
            "2024-03",
            net_interest_income=0.4,
            opex=0.1,
            provisions=0.1,
            pat=0.15,
            net_margin=37.5,
        ),
    ],
    "risk_metrics": [
        make_monthly_row(
            "2024-01", gnpa_pct=5, nnpa_pct=2.5, pcr_pct=70, car_pct=15, cost_of_funds=8
        ),
        make_monthly_row(
            "2024-02",
            gnpa_pct=5.01,
            nnpa_pct=2.6,
            pcr_pct=54.99,
            car_pct=14.99,
            cost_of_funds=8.1,
        ),
        make_monthly_row(
            "2024-03",
            gnpa_pct=4,
            nnpa_pct=None,
            pcr_pct=60,
            car_pct=18,
            cost_of_funds=8.2,
        ),
    ],
}


def make_hand_calculated_tables(spark):
    return ReportingTables(
        **{name: table(spark, name, rows) for name, rows in ROWS.items()}
    )
