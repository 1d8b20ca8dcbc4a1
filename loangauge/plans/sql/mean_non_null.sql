SELECT year, product_type, count(*) AS row_count,
       round((avg(outstanding_amount))::DECIMAL(38, 10), 2)::DOUBLE AS mean_outstanding,
       round((avg(interest_rate))::DECIMAL(38, 10), 2)::DOUBLE AS mean_interest_rate,
       round((avg(emi_amount))::DECIMAL(38, 10), 2)::DOUBLE AS mean_emi
FROM loan_portfolio
WHERE status IN ('Active', 'NPA')
GROUP BY ALL
