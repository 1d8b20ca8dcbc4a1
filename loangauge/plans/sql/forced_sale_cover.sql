WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), valued AS (
    SELECT loan_id, asset_id, year * 12 + month AS since,
           round(greatest(realisable_value, 0)::DECIMAL(28, 2) * CASE asset_type
               WHEN 'Property' THEN 0.75 WHEN 'Vehicle' THEN 0.7 WHEN 'Machinery' THEN 0.6 WHEN 'Stock' THEN 0.5 ELSE 1
           END, 2) AS worth
    FROM collateral_valuations
    WHERE realisable_value IS NOT NULL
), assets AS (
    SELECT loan_id, year, month, arg_max(worth, since) AS worth
    FROM book JOIN valued USING (loan_id)
    WHERE year * 12 + month - since BETWEEN 0 AND 18
    GROUP BY loan_id, year, month, asset_id
), covered AS (
    SELECT year, month, outstanding_amount AS owed, coalesce(sum(worth), 0) AS cover,
           round((100 * owed / nullif(cover, 0))::DECIMAL(38, 10), 2) AS ltv
    FROM book LEFT JOIN assets USING (loan_id, year, month)
    WHERE status IN ('Active', 'NPA') AND outstanding_amount > 0
    GROUP BY loan_id, year, month, outstanding_amount
)
SELECT year, month,
       CASE WHEN ltv <= 50 THEN 'up to 50' WHEN ltv <= 75 THEN 'up to 75' WHEN ltv <= 100 THEN 'up to 100'
            WHEN ltv > 100 THEN 'over 100' ELSE 'no collateral' END AS ltv_band,
       count(*) AS loan_count, round(sum(owed) * 0.01, 2)::DOUBLE AS aum_crores,
       round((100 * sum(owed) / sum(sum(owed)) OVER (PARTITION BY year, month))::DECIMAL(38, 10), 2)::DOUBLE
           AS book_share_pct,
       round(sum(greatest(owed - cover, 0)) * 0.01, 2)::DOUBLE AS unsecured_crores
FROM covered
GROUP BY year, month, ltv_band
