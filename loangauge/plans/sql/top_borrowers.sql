WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), borrowers AS (
    SELECT year, month, customer_id, count(*) AS loan_count, coalesce(sum(outstanding_amount), 0) AS owed,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa,
           sum(sum(outstanding_amount)) OVER (PARTITION BY year, month) AS whole
    FROM book
    WHERE status IN ('Active', 'NPA')
    GROUP BY year, month, customer_id
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY owed DESC, customer_id)::INT AS position,
       customer_id, loan_count, owed::DOUBLE AS exposure, npa::DOUBLE AS npa_exposure,
       round((100 * owed / nullif(whole, 0))::DECIMAL(38, 10), 4)::DOUBLE AS share_pct
FROM borrowers
WHERE customer_id IS NOT NULL
QUALIFY position <= 20
