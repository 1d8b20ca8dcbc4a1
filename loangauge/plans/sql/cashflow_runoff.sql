WITH RECURSIVE book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), schedule AS (
    SELECT product_type, interest_rate, emi_amount, 0 AS months_ahead, 0::DECIMAL(28, 2) AS interest,
           0::DECIMAL(28, 2) AS payment, outstanding_amount::DECIMAL(28, 2) AS owed
    FROM book
    WHERE status = 'Active' AND outstanding_amount > 0 AND emi_amount > 0 AND interest_rate BETWEEN 0 AND 100
      AND t = (SELECT max(t) FROM book)
    UNION ALL
    SELECT product_type, interest_rate, emi_amount, months_ahead + 1,
           round((owed * interest_rate / 1200)::DECIMAL(38, 8), 2) AS charged,
           least(emi_amount, owed + charged) AS paid, owed + charged - paid
    FROM schedule
    WHERE owed > 0 AND months_ahead < 36
)
SELECT product_type, months_ahead, count(*) AS loan_count, sum(interest)::DOUBLE AS interest,
       sum(payment - interest)::DOUBLE AS principal, sum(owed)::DOUBLE AS closing_balance
FROM schedule
WHERE months_ahead > 0
GROUP BY ALL
