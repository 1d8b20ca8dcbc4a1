"""Test the SQL functions against their equivalent column expressions."""

from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loangauge.functions import lending, money, months
from loangauge.functions.sql import register_functions
from tests.support import values

# Ratios of these amounts include exact rounding ties and values just below a tie.
AMOUNTS = [
    None,
    "0",
    "0.01",
    "0.18",
    "-0.18",
    "1",
    "12",
    "500.5",
    "-500.5",
    "800",
    "-1200",
    "1234499.96",
    "10000000",
]


@pytest.fixture(scope="module")
def cases(spark):
    register_functions(spark)
    pairs = list(product([amount and Decimal(amount) for amount in AMOUNTS], repeat=2))
    arrays = [pa.array(column, pa.decimal128(18, 2)) for column in zip(*pairs)]
    return spark.createDataFrame(pa.table(arrays, ["a", "b"])).selectExpr(
        "*",
        "int(a) * 30 + int(b) % 2 AS tenure",
        "2000 + abs(int(a)) % 30 AS year",
        "1 + pmod(int(b), 12) AS month",
        "elt(1 + pmod(int(a), 3), 'Active', 'NPA', 'npa') AS status",
    )


def test_sql_functions_match_column_expressions_including_rounding_ties(cases):
    a, b = F.col("a"), F.col("b")
    sql_to_column = {
        "pct(a, b)": money.pct(a, b),
        "growth_pct(a, b)": money.growth_pct(a, b),
        "crores(a)": money.crores(a),
        "annuity(a, b)": lending.monthly_instalment(a, b),
        "annuity(a, b, months => 7)": lending.monthly_instalment(a, b, 7),
        "agreed_term(tenure)": lending.tenure_in_months(F.col("tenure")),
        "is_live(status)": lending.is_live(),
        "month_no(year, month)": months.month_index(),
        "period(year, month)": months.period(),
    }
    assert values(cases.selectExpr(*sql_to_column).toDF(*"abcdefghi")) == values(
        cases, *sql_to_column.values()
    )


@pytest.mark.usefixtures("cases")
def test_calendar_months_table_function_supports_lateral_joins(spark):
    schedule_df = spark.sql("""
        SELECT loan_id, due.year, due.month
        FROM VALUES (1, 2023, 11, 3), (2, 2024, 1, 0) AS agreed(loan_id, year, month, tenure),
             LATERAL calendar_months(year * 12 + month, year * 12 + month - 1 + tenure) AS due
    """)
    assert sorted(values(schedule_df)) == [(1, 2023, 12), (1, 2024, 1), (1, 2024, 2)]
