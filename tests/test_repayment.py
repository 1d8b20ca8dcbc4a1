"""Test closed-form repayment formulas against month-by-month amortisation in exact rational arithmetic."""

import math
from decimal import Decimal
from fractions import Fraction
from itertools import count, islice, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loangauge.functions.lending import remaining_balance, months_to_repay
from loangauge.functions.sql import register_functions
from loangauge.operators.terms import projected_overruns
from tests.support import make_monthly_row, loan, loan_table, table, values

# Edge cases include instalments that equal the interest, repay the balance exactly, or leave half a cent.
BALANCES = [None, "-5", "0", "0.3", "100", "500.5", "1000"]
RATES = [None, "-1200", "-12", "0", "12", "26.35"]
INSTALMENTS = [None, "-1", "0", "0.1", "10", "101", "2000"]
TERMS = [
    tuple(term and Decimal(term) for term in terms)
    for terms in product(BALANCES, RATES, INSTALMENTS)
]


def iter_balances(*terms):
    balance, rate, instalment = map(Fraction, terms)
    while True:
        yield balance
        balance += balance * rate / 1200 - instalment


def are_valid_terms(terms):
    return None not in terms and terms[1] > -1200


def reference_balance(terms, months):
    if are_valid_terms(terms):
        return (
            Decimal(
                math.floor(
                    100 * max(next(islice(iter_balances(*terms), months, None)), 0)
                    + Fraction(1, 2)
                )
            )
            / 100
        )


def reference_months_to_repay(terms):
    balance, rate, instalment = terms
    if balance is not None and balance <= 0:
        return 0
    if are_valid_terms(terms) and instalment > max(0, balance * rate / 1200):
        return next(
            months
            for months, remaining in zip(count(), iter_balances(*terms))
            if remaining <= 0
        )


@pytest.fixture(scope="module")
def cases(spark):
    register_functions(spark)
    columns = [pa.array(column, pa.decimal128(18, 2)) for column in zip(*TERMS)]
    return spark.createDataFrame(pa.table(columns, ["amount", "rate", "emi"]))


@pytest.mark.parametrize("months", [0, 1, 7, 60])
def test_remaining_balance_matches_reference(cases, months):
    sql_expr = F.expr(f"balance_after(amount, rate, emi, {months})")
    actual = values(
        cases, remaining_balance(*map(F.col, cases.columns), F.lit(months)), sql_expr
    )
    assert actual == [(reference_balance(terms, months),) * 2 for terms in TERMS]


def test_months_to_repay_matches_reference(cases):
    actual = values(
        cases,
        months_to_repay(*map(F.col, cases.columns)),
        F.expr("months_to_repay(amount, rate, emi)"),
    )
    assert actual == [(reference_months_to_repay(terms),) * 2 for terms in TERMS]


@pytest.mark.usefixtures("cases")
def test_repayment_schedule_ends_at_payoff_or_maturity(spark):
    schedule = spark.sql("""
        SELECT loan_id, due.*
        FROM VALUES (1, 1000, 120, 600, 9), (2, 30, 0, 10, 2), (3, 30, 0, 10, 0), (4, 30, NULL, 10, 2)
                 AS agreed(loan_id, amount, rate, emi, tenure),
             LATERAL repayment_schedule(amount, rate, emi, tenure) AS due
    """)
    expected = [
        (1, 1, 1000, 500, 500),
        (1, 2, 500, 500, 0),
        (2, 1, 30, 10, 20),
        (2, 2, 20, 10, 10),
    ]
    assert sorted(values(schedule)) == expected


def test_projected_overruns_classifies_outlook_and_applies_rate_rise(spark):
    loan_terms = {
        1: (100, 0, 22),
        2: (100, 0, 20),
        3: (1000, 12, 14),
        4: (40, 0, 3),
        5: (100, 0, None),
        6: (0, 0, None),
    }
    loans = loan_table(
        spark,
        [
            loan(n, "2024-01", balance, interest_rate=rate)
            for n, (balance, rate, _) in loan_terms.items()
        ],
    )
    rows = [
        make_monthly_row("2023-01", loan_id=n, tenure_months=tenure)
        for n, (*_, tenure) in loan_terms.items()
    ]
    agreements = table(spark, "loan_agreements", rows)
    assert [
        row[3:] for row in sorted(values(projected_overruns(loans, agreements)))
    ] == [
        ("2024-11", 10, 10, 0, "on_time"),
        ("2024-09", 8, 10, 20, "late"),
        ("2024-03", 2, None, 1000, "never"),
        ("2023-04", 0, 4, 40, "late"),
        (None, None, 10, None, "unknown"),
        (None, None, 0, None, "on_time"),
    ]
    stressed = projected_overruns(loans, agreements, rate_rise=12).filter("loan_id = 1")
    assert values(stressed, "months_needed", "balloon_amount", "outlook") == [
        (11, Decimal("5.84"), "late")
    ]
