WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), products AS (
    SELECT year, month, product_type, count(*) AS loan_count,
           sum(outstanding_amount * interest_rate) / sum(outstanding_amount) AS earned
    FROM book
    WHERE status IN ('Active', 'NPA') AND outstanding_amount > 0 AND interest_rate IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, product_type, loan_count, round((earned)::DECIMAL(38, 10), 4)::DOUBLE AS yield_pct,
       cost_of_funds::DOUBLE AS cost_of_funds,
       round((earned - cost_of_funds)::DECIMAL(38, 10), 4)::DOUBLE AS spread_pct
FROM products LEFT JOIN risk_metrics USING (year, month)
