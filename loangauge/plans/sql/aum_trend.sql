SELECT year, month, round(sum(outstanding_amount) * 0.01, 2)::DOUBLE AS aum_crores,
       printf('%04d-%02d', year, month) AS period
FROM loan_portfolio
WHERE status IN ('Active', 'NPA')
GROUP BY ALL
ORDER BY period
