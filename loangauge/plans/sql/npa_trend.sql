WITH books AS (
    SELECT year, month, sum(outstanding_amount) AS book,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
)
SELECT year, month, printf('%04d-%02d', year, month) AS period,
       gnpa_pct::DOUBLE AS gnpa_pct, nnpa_pct::DOUBLE AS nnpa_pct, pcr_pct::DOUBLE AS pcr_pct,
       round((100 * npa / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS portfolio_gnpa_pct
FROM risk_metrics LEFT JOIN books USING (year, month)
ORDER BY period
