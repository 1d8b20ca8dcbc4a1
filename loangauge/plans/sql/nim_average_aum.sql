WITH books AS (
    SELECT year, month,
           avg(sum(outstanding_amount) * 0.01) OVER (ORDER BY year * 12 + month RANGE 1 PRECEDING) AS book
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY year, month
)
SELECT year, month, printf('%04d-%02d', year, month) AS period, net_interest_income::DOUBLE AS nii_crores,
       round((book)::DECIMAL(38, 10), 2)::DOUBLE AS average_aum_crores,
       round((100 * nii_crores / nullif(book, 0))::DECIMAL(38, 10), 4)::DOUBLE AS nim_monthly_pct,
       round((1200 * nii_crores / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS nim_annualised_pct
FROM profit_loss JOIN books USING (year, month)
ORDER BY period
