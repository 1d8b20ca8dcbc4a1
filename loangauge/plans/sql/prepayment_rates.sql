WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), steps AS (
    SELECT b.product_type, b.year, b.month, if(b.status = 'Closed', 0, b.outstanding_amount) AS actual,
           a.outstanding_amount - a.emi_amount
               + round((a.outstanding_amount * a.interest_rate / 1200)::DECIMAL(38, 8), 2) AS planned
    FROM book a JOIN book b ON b.loan_id = a.loan_id AND b.t = a.t + 1
    WHERE a.status = 'Active' AND a.dpd_bucket = 0 AND a.emi_amount > 0 AND a.interest_rate BETWEEN 0 AND 100
      AND a.outstanding_amount > 0 AND a.outstanding_amount <= a.disbursed_amount
      AND (b.status = 'Closed' OR b.status = 'Active' AND b.outstanding_amount >= 0)
)
SELECT product_type, year, month, count(*) AS loan_count, sum(planned)::DOUBLE AS scheduled,
       sum(greatest(planned - actual, 0))::DOUBLE AS prepaid,
       round((100 * prepaid / scheduled)::DECIMAL(38, 10), 4)::DOUBLE AS monthly_pct,
       100 * (1 - pow(1 - prepaid / scheduled, 12)) AS annual_pct
FROM steps
WHERE planned > 0
GROUP BY product_type, year, month
