SELECT year, month, printf('%04d-%02d', year, month) AS period,
       sum(amount_due)::DOUBLE AS total_due, sum(amount_collected)::DOUBLE AS total_collected,
       round((100 * total_collected / nullif(total_due, 0))::DECIMAL(38, 10), 2)::DOUBLE AS collection_efficiency_pct
FROM collections
GROUP BY year, month
ORDER BY period
