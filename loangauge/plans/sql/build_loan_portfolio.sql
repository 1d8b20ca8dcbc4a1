WITH balances AS (
    SELECT *, CASE WHEN status IN ('Active', 'NPA') THEN round(disbursed_amount::DECIMAL(28, 2) * outstanding_factor, 2)
                   ELSE 0 END::DECIMAL(18, 2) AS outstanding_amount, interest_rate / 1200 AS r
    FROM loan_tape
), loans AS (
    SELECT *, round(CASE WHEN outstanding_amount = 0 THEN 0
                         WHEN r = 0 THEN outstanding_amount / 36
                         WHEN r > -1 THEN outstanding_amount * r / (1 - pow(1 + r, -36))
                    END::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS emi_amount
    FROM balances
)
SELECT loan_id, month, year, product_type, disbursed_amount, outstanding_amount, status, customer_segment,
       geography, interest_rate, emi_amount, dpd_bucket
FROM loans
