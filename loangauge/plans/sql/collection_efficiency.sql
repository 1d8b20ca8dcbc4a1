SELECT year, product_type, geography, count(DISTINCT loan_id) AS loan_count,
       sum(amount_due)::DOUBLE AS total_due, sum(amount_collected)::DOUBLE AS total_collected,
       round((100 * total_collected / nullif(total_due, 0))::DECIMAL(38, 10), 2)::DOUBLE AS collection_efficiency_pct
FROM collections JOIN loan_portfolio USING (loan_id, year, month)
GROUP BY year, product_type, geography
ORDER BY year, collection_efficiency_pct DESC NULLS LAST, product_type NULLS LAST, geography NULLS LAST
