WITH books AS (
    SELECT year, month, sum(outstanding_amount) * 0.01 AS book
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
)
SELECT year, month, printf('%04d-%02d', year, month) AS period,
       net_interest_income::DOUBLE AS nii_crores, round(book, 2)::DOUBLE AS aum_crores,
       round((100 * nii_crores / nullif(book, 0))::DECIMAL(38, 10), 4)::DOUBLE AS nim_monthly_pct,
       round((1200 * nii_crores / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS nim_annualised_pct
FROM profit_loss JOIN books USING (year, month)
ORDER BY period
