"""SQL UDFs that expose the library's exact arithmetic and lending expressions to user-defined SQL KPIs.

Spark inlines the function bodies into the query, so they compile like built-ins and need no Python workers.
"""

from pyspark.sql import SparkSession

from loangauge.functions.lending import (
    ACTIVE,
    DAYS_PER_MONTH,
    MAX_TERM_MONTHS,
    INSTALMENT_TOLERANCE,
    NPA,
    STANDARD_TENURE_MONTHS,
)

# Enough precision for any monetary total, including in crores, while staying exact when scaled for a percentage.
AMOUNT_TYPE = "DECIMAL(32, 6)"
LOAN_TERM_PARAMS = (
    "owed DECIMAL(18, 2), yearly_rate_pct DECIMAL(18, 2), instalment DECIMAL(18, 2)"
)

# Maps each function name to the rest of its CREATE FUNCTION statement. A function may call those defined above it.
FUNCTION_DEFINITIONS = {
    "pct": f"""(part {AMOUNT_TYPE}, whole {AMOUNT_TYPE}) RETURNS DECIMAL(35, 2)
        COMMENT 'The exact percentage to two places, halves away from zero; null if the whole is zero or null'
        RETURN round(try_divide(100000 * part - try_mod(100000 * part, whole), whole) * 0.001, 2)""",
    "growth_pct": f"""(amount {AMOUNT_TYPE}, earlier {AMOUNT_TYPE}) RETURNS DECIMAL(35, 2)
        COMMENT 'The change from an earlier amount, in percent'
        RETURN pct(amount - earlier, earlier)""",
    "crores": f"""(lakhs {AMOUNT_TYPE}) RETURNS DECIMAL(27, 2)
        COMMENT 'Lakhs as crores, to two places'
        RETURN round(lakhs * 0.01, 2)""",
    "annuity": f"""(principal {AMOUNT_TYPE}, yearly_rate_pct {AMOUNT_TYPE}, months INT DEFAULT {STANDARD_TENURE_MONTHS})
        RETURNS DECIMAL(18, 2)
        COMMENT 'The equal monthly instalment that repays the principal with interest'
        RETURN CASE
            WHEN principal = 0 THEN 0
            WHEN yearly_rate_pct = 0 THEN pct(principal, 100 * months)
            WHEN yearly_rate_pct > -1200 THEN CAST(
                try_divide(
                    double(principal) * (double(yearly_rate_pct) / 1200),
                    -expm1(-months * log1p(double(yearly_rate_pct) / 1200))
                ) AS DECIMAL(18, 2))
        END""",
    "balance_after": f"""({LOAN_TERM_PARAMS}, months BIGINT) RETURNS DECIMAL(38, 2)
        COMMENT 'What is still owed after so many monthly instalments, at least 0'
        RETURN CASE WHEN owed + instalment + months IS NOT NULL AND yearly_rate_pct > -1200 THEN try_cast(
            greatest(0, double(owed) - (double(instalment) - double(owed) * (double(yearly_rate_pct) / 1200)) * if(
                yearly_rate_pct = 0,
                months,
                expm1(months * log1p(double(yearly_rate_pct) / 1200)) / (double(yearly_rate_pct) / 1200)
            )) AS DECIMAL(38, 6))
        END""",
    "months_to_repay": f"""({LOAN_TERM_PARAMS}) RETURNS BIGINT
        COMMENT 'The number of instalments that clear a balance, the last in part; null if they never do'
        RETURN CASE
            WHEN owed <= 0 THEN 0
            WHEN instalment > 0 AND 1200 * instalment > owed * yearly_rate_pct THEN ceil(if(
                yearly_rate_pct = 0,
                double(owed) / double(instalment),
                -log1p(-double(owed) / double(instalment) * (double(yearly_rate_pct) / 1200))
                    / log1p(double(yearly_rate_pct) / 1200)
            ) - {INSTALMENT_TOLERANCE})
        END""",
    "is_live": f"""(status STRING) RETURNS BOOLEAN
        COMMENT 'Whether a loan is on the book, performing or not'
        RETURN status IN ('{ACTIVE}', '{NPA}')""",
    "agreed_term": f"""(tenure INT) RETURNS INT
        COMMENT 'The months of an agreed term, also of one given in days; null if it is unusable'
        RETURN CASE
            WHEN tenure BETWEEN 1 AND {MAX_TERM_MONTHS} THEN tenure
            WHEN tenure > 0 AND tenure % {DAYS_PER_MONTH} = 0 THEN tenure div {DAYS_PER_MONTH}
        END""",
    "month_no": """(year INT, month INT) RETURNS INT
        COMMENT 'A number by which neighbouring months differ by one'
        RETURN year * 12 + month - 1""",
    "period": """(year INT, month INT) RETURNS STRING
        COMMENT 'A month as YYYY-MM'
        RETURN CASE WHEN year + month IS NOT NULL THEN format_string('%04d-%02d', year, month) END""",
    "calendar_months": """(first_no INT, last_no INT) RETURNS TABLE (year INT, month INT)
        COMMENT 'A row for every month from one month number to another; none if they are out of order or null'
        RETURN SELECT int(floor(number / 12)), pmod(number, 12) + 1
            FROM explode(CASE WHEN first_no <= last_no THEN sequence(first_no, last_no) END) AS months(number)""",
    "repayment_schedule": f"""({LOAN_TERM_PARAMS}, months INT)
        RETURNS TABLE (instalment_no INT, opening DECIMAL(38, 2), principal DECIMAL(38, 2), closing DECIMAL(38, 2))
        COMMENT 'A row for each of so many instalments that still finds something owed'
        RETURN SELECT due, opening, opening - closing, closing
            FROM (
                SELECT due, balance_after(owed, yearly_rate_pct, instalment, due - 1) AS opening,
                       balance_after(owed, yearly_rate_pct, instalment, due) AS closing
                FROM explode(CASE WHEN months > 0 THEN sequence(1, months) END) AS dues(due)
            )
            WHERE opening > 0""",
}


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs in the session, replacing any temporary functions with the same names."""
    for name, definition in FUNCTION_DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
