WITH old AS (
    SELECT * FROM loan_portfolio
    WHERE loaded_at < (SELECT max(make_date(year, month, 1)) FROM loan_portfolio)
    QUALIFY rank() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), new AS (
    SELECT * FROM loan_portfolio
    QUALIFY rank() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
)
SELECT loan_id, month, year, product_type, disbursed_amount, outstanding_amount, status, customer_segment, geography,
       interest_rate, emi_amount, dpd_bucket, customer_id,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (SELECT *, false AS is_new FROM old UNION ALL SELECT *, true FROM new)
GROUP BY ALL
HAVING old_count != new_count
