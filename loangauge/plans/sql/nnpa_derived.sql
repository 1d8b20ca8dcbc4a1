WITH books AS (
    SELECT year, month, coalesce(sum(outstanding_amount), 0) * 0.01 AS book,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) * 0.01 AS npa
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
), provided AS (
    SELECT year, month, coalesce(sum(provisions) OVER (ORDER BY year, month), 0) AS held FROM profit_loss
)
SELECT year, month, printf('%04d-%02d', year, month) AS period, round(book, 2)::DOUBLE AS aum_crores,
       round(npa, 2)::DOUBLE AS npa_crores, held::DOUBLE AS cumulative_provisions_cr,
       round((100 * (npa - held) / nullif(book - held, 0))::DECIMAL(38, 10), 2)::DOUBLE AS nnpa_pct
FROM books JOIN provided USING (year, month)
ORDER BY period
