WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), dated AS (
    SELECT *, year * 12 + month AS t, max(year * 12 + month) OVER () AS latest FROM book
), rates AS (
    SELECT product_type, avg(EXISTS (
        SELECT 1 FROM dated AS later
        WHERE later.loan_id = own.loan_id AND later.t - own.t BETWEEN 1 AND 12
          AND later.status IN ('NPA', 'Written-off')
    )::INT) AS chance
    FROM dated AS own
    WHERE status = 'Active' AND t <= latest - 12
    GROUP BY product_type
)
SELECT coalesce('customer ' || customer_id, 'loan ' || loan_id) AS borrower, outstanding_amount / 100 AS crores,
       coalesce(chance, 0) AS chance
FROM dated LEFT JOIN rates ON dated.product_type IS NOT DISTINCT FROM rates.product_type
WHERE t = latest AND status = 'Active' AND outstanding_amount > 0
