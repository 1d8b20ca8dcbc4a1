WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), live AS (
    SELECT *, status = 'Active' AND customer_id IS NOT NULL
                  AND bool_or(status = 'NPA') OVER (PARTITION BY year, month, customer_id) AS tainted
    FROM book
    WHERE status IN ('Active', 'NPA')
), months AS (
    SELECT year, month, count(*) AS live_loans, count(*) FILTER (status = 'NPA') AS npa_loans,
           count(*) FILTER (tainted) AS tainted_loans, sum(outstanding_amount) AS owed,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA' OR tainted), 0) AS linked
    FROM live
    GROUP BY ALL
)
SELECT * EXCLUDE (owed, npa, linked),
       round((100 * npa / nullif(owed, 0))::DECIMAL(38, 10), 2)::DOUBLE AS loan_gnpa_pct,
       round((100 * linked / nullif(owed, 0))::DECIMAL(38, 10), 2)::DOUBLE AS borrower_gnpa_pct
FROM months
