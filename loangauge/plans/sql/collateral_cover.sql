WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), valued AS (
    SELECT DISTINCT loan_id, asset_id, year * 12 + month AS since, greatest(realisable_value, 0) AS worth
    FROM collateral_valuations
    WHERE realisable_value IS NOT NULL
), assets AS (
    SELECT loan_id, year, month, arg_max(worth, since) AS worth, year * 12 + month - max(since) AS age
    FROM book JOIN valued USING (loan_id)
    WHERE since <= year * 12 + month
    GROUP BY loan_id, year, month, asset_id
), covered AS (
    SELECT loan_id, year, month, outstanding_amount, count(worth) AS asset_count,
           coalesce(sum(worth), 0)::DECIMAL(38, 2) AS collateral_value, max(age) AS oldest_valuation_months
    FROM book LEFT JOIN assets USING (loan_id, year, month)
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
)
SELECT *, round((100 * outstanding_amount / nullif(collateral_value, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ltv_pct,
       if(outstanding_amount < collateral_value, 0, outstanding_amount - collateral_value)::DECIMAL(38, 2)
           AS unsecured_amount
FROM covered
