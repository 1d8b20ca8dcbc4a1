"""Tests for exact decimal arithmetic and calendar expressions."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loangauge.functions.lending import monthly_instalment
from loangauge.functions.money import clamp, crores, exact, to_money, pct, safe_divide
from loangauge.functions.months import (
    Month,
    epoch_micros,
    format_period,
    format_quarter,
)
from loangauge.schemas import MONEY
from tests.support import values

HUNDREDTHS = st.integers(-(10**26), 10**26) | st.integers(-400, 400)


def evaluate(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


def round_half_away_from_zero(value, places):
    return Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    ) * (1 if value >= 0 else -1)


@settings(max_examples=15, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(HUNDREDTHS, HUNDREDTHS), min_size=30, max_size=60),
    places=st.sampled_from([0, 2, 4]),
)
def test_safe_divide_matches_rational_arithmetic(spark, pairs, places):
    arrays = (
        pa.array([Decimal(f"{amount}e-2") for amount in column], pa.decimal128(38, 2))
        for column in zip(*pairs)
    )
    actual = values(
        spark.createDataFrame(pa.table(list(arrays), ["n", "d"])),
        safe_divide("n", "d", places),
    )
    assert actual == [
        round_half_away_from_zero(Fraction(n, d), places) if d else None
        for n, d in pairs
    ]


def test_pct_avoids_double_rounding(spark):
    numerator, denominator = (
        exact(amount).cast("decimal(38,2)") for amount in (1_234_499.96, 10_000_000)
    )
    assert evaluate(spark, pct(numerator, denominator)) == (Decimal("12.34"),)


def test_crores_rounds_half_away_from_zero(spark):
    assert evaluate(spark, crores(exact(500.5)), crores(exact(-500.5))) == (
        Decimal("5.01"),
        Decimal("-5.01"),
    )


def test_safe_divide_rejects_too_many_decimal_places(spark):
    with pytest.raises(ValueError, match="places"):
        safe_divide("n", "d", places=6)


def test_null_amount_propagates_and_overflow_raises(spark):
    null_amount = F.lit(None).cast(MONEY)
    assert evaluate(spark, clamp(null_amount, 0, 1), to_money(null_amount)) == (
        None,
        None,
    )
    with pytest.raises(
        PySparkException, match="Too large to store as money: 10000000000000000"
    ):
        evaluate(spark, to_money(exact(10**16)))


@pytest.mark.parametrize(
    ("principal", "rate", "instalment"),
    [
        ("800", "12", "26.57"),
        ("-800", "12", "-26.57"),
        ("360", "0", "10.00"),
        ("0.18", "0", "0.01"),
        ("0", None, "0.00"),
        (None, "12", None),
        ("800", None, None),
        ("800", "-1200", None),
        ("800", "-1199.99", "0.00"),
    ],
)
def test_monthly_instalment(spark, principal, rate, instalment):
    (actual,) = evaluate(
        spark, monthly_instalment(F.lit(principal).cast(MONEY), F.lit(rate).cast(MONEY))
    )
    assert actual == (instalment and Decimal(instalment))


def test_month_labels(spark):
    december = F.lit(Month(2024, 1).plus(-1).number)
    labels = (
        format_period(december),
        format_quarter(december),
        format_quarter(december + 1),
        format_period(F.lit(None).cast("int")),
    )
    assert evaluate(spark, *labels) == ("2023-12", "2023-Q4", "2024-Q1", None)


@pytest.mark.parametrize(
    "moment",
    ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.999999", "9999-12-31 23:59:59"],
)
def test_epoch_micros_ignores_session_timezone(spark, moment):
    expected = (datetime.fromisoformat(moment) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )
    assert evaluate(spark, epoch_micros(F.lit(moment).cast("timestamp_ntz"))) == (
        expected,
    )
