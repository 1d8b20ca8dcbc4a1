WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), months AS (
    SELECT year, month, count(*) FILTER (status IN ('Active', 'NPA')) AS live_loans, max(loaded_at) AS last_loaded_at,
           coalesce(sum(outstanding_amount) FILTER (status IN ('Active', 'NPA')), 0) AS live,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa,
           coalesce(sum(outstanding_amount) FILTER (status IN ('Active', 'NPA') AND dpd_bucket >= 30), 0) AS past_30
    FROM book
    GROUP BY ALL
)
SELECT year, month, live_loans, round(live * 0.01, 2)::DOUBLE AS aum_crores,
       round((100 * npa / nullif(live, 0))::DECIMAL(38, 10), 2)::DOUBLE AS gnpa_pct,
       round((100 * past_30 / nullif(live, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_30_pct, last_loaded_at
FROM months
