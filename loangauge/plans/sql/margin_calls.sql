WITH book AS (
    SELECT *, year * 12 + month - 1 AS number, printf('%04d-%02d', year, month) AS period FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), assets AS (
    SELECT loan_id, number, arg_max(greatest(realisable_value, 0), valued.year * 12 + valued.month) AS worth
    FROM book JOIN collateral_valuations AS valued USING (loan_id)
    WHERE realisable_value IS NOT NULL AND valued.year * 12 + valued.month - 1 <= number
    GROUP BY loan_id, number, asset_id
), secured AS (
    SELECT loan_id, number, period, outstanding_amount AS owed, sum(worth) AS cover
    FROM book JOIN assets USING (loan_id, number)
    WHERE status IN ('Active', 'NPA') AND outstanding_amount IS NOT NULL
    GROUP BY ALL
), stretches AS (
    -- A stretch runs from one month at or under the release level to just before the next, and holds at most one call.
    SELECT *, count(*) FILTER (owed <= 0.9 * cover) OVER history AS stretch,
           lag(cover) OVER history AS cover_before, lead(owed) OVER history AS owed_next
    FROM secured
    WINDOW history AS (PARTITION BY loan_id ORDER BY number)
), called AS (
    SELECT * FROM stretches
    QUALIFY bool_or(owed > cover) OVER (PARTITION BY loan_id, stretch ORDER BY number)
)
SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY stretch))::INT AS call_no,
       min(period) AS start_period, max(period) AS end_period, count(*)::INT AS month_count,
       round(max(owed - 0.9 * cover), 2)::DECIMAL(38, 2) AS peak_shortfall,
       arg_min(CASE WHEN cover_before IS NULL THEN 'first_valuation'
                    WHEN owed > cover_before THEN 'balance'
                    ELSE 'revaluation' END, number) AS cause,
       arg_max(CASE WHEN owed_next <= 0.9 * cover THEN 'repaid'
                    WHEN owed_next IS NOT NULL THEN 'topped_up'
                    WHEN number = (SELECT max(number) FROM book) THEN 'open'
                    ELSE 'left_book' END, number) AS outcome
FROM called
GROUP BY loan_id, stretch
