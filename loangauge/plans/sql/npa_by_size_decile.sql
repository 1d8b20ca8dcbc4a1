WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), sized AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY disbursed_amount, loan_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM book
    WHERE status IN ('Active', 'NPA') AND disbursed_amount IS NOT NULL AND t = (SELECT max(t) FROM book)
)
SELECT decile, count(*) AS loan_count,
       min(disbursed_amount)::DOUBLE AS min_disbursed, max(disbursed_amount)::DOUBLE AS max_disbursed,
       coalesce(sum(outstanding_amount), 0)::DOUBLE AS outstanding,
       round((100 * coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0)
              / nullif(outstanding, 0))::DECIMAL(38, 10), 2)::DOUBLE AS gnpa_pct,
       round((100 * coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 30), 0)
              / nullif(outstanding, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_30_pct
FROM sized
GROUP BY decile
