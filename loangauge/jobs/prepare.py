"""Preparation job: build the report's CSV input tables from a loan tape and planning tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge import schemas
from loangauge.functions.money import total
from loangauge.functions.months import MONTH_KEYS
from loangauge.operators import derivations
from loangauge.operators.joins import stack
from loangauge.sources.csv_tables import read_csv, write_csv_tables
from loangauge.sources.parquet import read_inputs

# Maps each prepared table to its schema and the two columns summed for its control totals.
CONTROL_TOTAL_SPECS = {
    "loan_portfolio": (schemas.LOAN_RECORDS, "outstanding_amount", "emi_amount"),
    "collections": (schemas.COLLECTION_RECORDS, "amount_due", "amount_collected"),
    "profit_loss": (schemas.UNIT_PROFIT_LOSS, "provisions", "pat"),
    "risk_metrics": (schemas.UNIT_RISK_METRICS, "gnpa_pct", "nnpa_pct"),
}


def prepare_source_tables(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, int]:
    """Derive the four reporting tables, write them as CSV and return their row counts.

    Every table is fully overwritten, so a rerun also recovers from a run that stopped between tables.
    """
    tape_df, income_df, ratios_df, anchors_df = read_inputs(
        spark, input_folder, "loan_tape", "income_plans", "plan_ratios", "gnpa_anchors"
    )
    tables = {
        **derivations.build_tape_tables(tape_df),
        "profit_loss": derivations.build_profit_loss(income_df, ratios_df),
        "risk_metrics": derivations.build_risk_metrics(anchors_df, ratios_df),
    }
    return write_csv_tables(spark, tables, output_folder)


def compute_control_totals(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read back each prepared table and return its monthly row count and two control totals."""
    return stack(
        read_csv(spark, f"{csv_folder}/{name}.csv", schema)
        .groupBy(F.lit(name).alias("table_name"), *MONTH_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            total(first_col).cast(schemas.TOTAL).alias("first_total"),
            total(second_col).cast(schemas.TOTAL).alias("second_total"),
        )
        for name, (schema, first_col, second_col) in CONTROL_TOTAL_SPECS.items()
    )
