WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), owned AS (
    SELECT * REPLACE (arg_max(customer_id, month) OVER (PARTITION BY loan_id, year) AS customer_id),
           if(year = max(year) OVER (), 2, 1) AS schema_version
    FROM book
), receipts AS (
    SELECT loan_id, year, month, sum(amount_collected) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
)
SELECT customer_id, year,
       ((dense_rank() OVER (PARTITION BY customer_id, year ORDER BY loan_id) - 1) // 100 + 1)::INT AS part_no,
       schema_version, loan_id, month, status, outstanding_amount, dpd_bucket,
       if(schema_version = 2, coalesce(collected, 0), NULL)::DECIMAL(38, 2) AS amount_collected
FROM owned LEFT JOIN receipts USING (loan_id, year, month)
WHERE customer_id IS NOT NULL
