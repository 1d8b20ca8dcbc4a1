-- The balances from which approx_balance_quantiles picks.
SELECT year, month, product_type, list(outstanding_amount::DOUBLE ORDER BY outstanding_amount) AS balances
FROM loan_portfolio
WHERE status IN ('Active', 'NPA') AND outstanding_amount IS NOT NULL
GROUP BY ALL
