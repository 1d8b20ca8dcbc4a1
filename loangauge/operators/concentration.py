"""Concentration risk by geography, borrower and loan size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import sum_balance, balance_pct, is_live, is_npa
from loangauge.functions.money import cast_decimals_to_double, pct, safe_divide, total
from loangauge.functions.months import MONTH_KEYS
from loangauge.operators.book import current_book, get_live_loans
from loangauge.operators.kpis import par_columns
from loangauge.operators.ordering import (
    rank_with_totals,
    top_n_per_group,
    with_quantile_bands,
)
from loangauge.operators.series import sort_by_month


def geo_npa_concentration(loans: DataFrame) -> DataFrame:
    """Compute each geography's monthly share of the book and of NPA; ``concentration`` above 1 means outsized NPA."""
    geography_totals = (
        current_book(loans)
        .filter(is_live())
        .groupBy(*MONTH_KEYS, "geography")
        .agg(sum_balance().alias("book"), sum_balance(is_npa()).alias("npa"))
    )
    # The product of two sums can overflow the maximum decimal precision; fall back to doubles only in that case.
    ratio_of_shares = F.coalesce(
        safe_divide(
            F.try_multiply("npa", "total_book"), F.try_multiply("total_npa", "book")
        ),
        F.expr(
            "round(try_divide(double(npa) * total_book, double(total_npa) * book), 2)"
        ),
    )
    return cast_decimals_to_double(
        rank_with_totals(
            geography_totals, by="npa", totals=["book", "npa"], within=MONTH_KEYS
        ).select(
            *MONTH_KEYS,
            "geography",
            pct("book", "total_book").alias("aum_share_pct"),
            pct("npa", "total_npa").alias("npa_share_pct"),
            F.when(F.col("total_book") != 0, ratio_of_shares).alias("concentration"),
            F.col("rank").alias("npa_rank"),
        )
    )


def borrower_level_npa(loans: DataFrame) -> DataFrame:
    """Compute monthly gross NPA, treating all of a borrower's live loans as non-performing if any one is.

    Loans are aggregated per borrower instead of self-joined, so the cost stays linear even for a borrower
    with millions of loans. Loans with a null borrower id do not affect other loans.
    """
    borrower_totals = (
        current_book(loans)
        .filter(is_live())
        .groupBy(*MONTH_KEYS, "customer_id")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_npa()).alias("npa_loans"),
            sum_balance().alias("book"),
            sum_balance(is_npa()).alias("npa"),
        )
    )
    is_npa_borrower = F.col("customer_id").isNotNull() & (F.col("npa_loans") > 0)
    return sort_by_month(
        borrower_totals.groupBy(MONTH_KEYS).agg(
            total("loans").alias("live_loans"),
            total("npa_loans").alias("npa_loans"),
            total(F.col("loans") - F.col("npa_loans"), is_npa_borrower).alias(
                "tainted_loans"
            ),
            pct(total("npa"), total("book")).alias("loan_gnpa_pct"),
            pct(
                total("book", is_npa_borrower) + total("npa", ~is_npa_borrower),
                total("book"),
            ).alias("borrower_gnpa_pct"),
        )
    )


def top_borrowers(loans: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` largest borrower exposures per month, with their share of the total live book.

    The monthly total is aggregated in the same pass and ranked first, so the top-N filter retains it and
    the shares need neither a second scan nor a window over all borrowers.
    """
    exposures = (
        current_book(loans)
        .filter(is_live())
        .groupingSets(
            [[*MONTH_KEYS, "customer_id"], MONTH_KEYS], *MONTH_KEYS, "customer_id"
        )
        .agg(
            (F.grouping("customer_id") == 1).alias("is_total"),
            F.count("*").alias("loan_count"),
            sum_balance().alias("exposure"),
            sum_balance(is_npa()).alias("npa_exposure"),
        )
        .filter(F.col("is_total") | F.col("customer_id").isNotNull())
    )
    top_exposures = top_n_per_group(
        exposures,
        MONTH_KEYS,
        [F.desc("is_total"), F.desc("exposure"), "customer_id"],
        n + 1,
    )
    book_total = F.max(F.when(F.col("is_total"), F.col("exposure"))).over(
        Window.partitionBy(MONTH_KEYS)
    )
    return cast_decimals_to_double(
        top_exposures.withColumn("book", book_total)
        .filter(~F.col("is_total"))
        .select(
            *MONTH_KEYS,
            (F.col("position") - 1).alias("position"),
            "customer_id",
            "loan_count",
            "exposure",
            "npa_exposure",
            pct("exposure", "book", places=4).alias("share_pct"),
        )
    )


def npa_by_size_decile(loans: DataFrame) -> DataFrame:
    """Compute gross NPA and portfolio at risk for the latest live book by exact decile of disbursed amount."""
    loans_with_amount = get_live_loans(loans).filter(
        F.col("disbursed_amount").isNotNull()
    )
    projected = loans_with_amount.select(
        "loan_id", "disbursed_amount", "outstanding_amount", "status", "dpd_bucket"
    )
    return cast_decimals_to_double(
        with_quantile_bands(
            projected, order_by=["disbursed_amount", "loan_id"], bands=10, name="decile"
        )
        .groupBy("decile")
        .agg(
            F.count("*").alias("loan_count"),
            F.min("disbursed_amount").alias("min_disbursed"),
            F.max("disbursed_amount").alias("max_disbursed"),
            sum_balance().alias("outstanding"),
            balance_pct(is_npa()).alias("gnpa_pct"),
            *par_columns([30]),
        )
    )
