WITH book AS (
    SELECT *, year * 12 + month - 1 AS number FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), assets AS (
    SELECT loan_id, number, arg_max(greatest(realisable_value, 0), valued.year * 12 + valued.month) AS worth
    FROM book JOIN collateral_valuations AS valued USING (loan_id)
    WHERE realisable_value IS NOT NULL AND valued.year * 12 + valued.month - 1 <= number
    GROUP BY loan_id, number, asset_id
), covered AS (
    SELECT loan_id, number, outstanding_amount AS owed, coalesce(sum(worth), 0) AS cover,
           greatest(owed - cover, 0) AS unsecured
    FROM book LEFT JOIN assets USING (loan_id, number)
    WHERE status IN ('Active', 'NPA') AND outstanding_amount IS NOT NULL
    GROUP BY loan_id, number, outstanding_amount
), moves AS (
    SELECT coalesce(later.number, earlier.number + 1) AS number, earlier.unsecured AS opened, later.unsecured AS closed,
           greatest(later.owed - earlier.cover, 0) AS at_old_value
    FROM covered AS earlier
    FULL JOIN covered AS later ON later.loan_id = earlier.loan_id AND later.number = earlier.number + 1
)
SELECT number // 12 AS year, number % 12 + 1 AS month,
       coalesce(sum(opened), 0)::DECIMAL(38, 2) AS opening,
       coalesce(sum(closed) FILTER (opened IS NULL), 0)::DECIMAL(38, 2) AS entries,
       coalesce(sum(-opened) FILTER (closed IS NULL), 0)::DECIMAL(38, 2) AS exits,
       coalesce(sum(at_old_value - opened) FILTER (closed IS NOT NULL), 0)::DECIMAL(38, 2) AS balance_effect,
       coalesce(sum(closed - at_old_value) FILTER (opened IS NOT NULL), 0)::DECIMAL(38, 2) AS collateral_effect,
       coalesce(sum(closed), 0)::DECIMAL(38, 2) AS closing
FROM moves
WHERE number <= (SELECT max(number) FROM book)
GROUP BY number
ORDER BY year, month
