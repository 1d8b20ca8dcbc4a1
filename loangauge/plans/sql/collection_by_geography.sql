WITH efficiency AS (
    SELECT product_type, geography,
           round((100 * sum(amount_collected) / nullif(sum(amount_due), 0))::DECIMAL(38, 10), 2) AS pct
    FROM collections JOIN loan_portfolio USING (loan_id, year, month)
    WHERE year = 2024
    GROUP BY ALL
)
SELECT geography, round((avg(pct))::DECIMAL(38, 10), 2)::DOUBLE AS collection_efficiency_pct
FROM efficiency
GROUP BY ALL
