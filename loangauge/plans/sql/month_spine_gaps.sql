WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), calendar AS (
    SELECT loan_id, unnest(range(min(t), (SELECT max(t) FROM book) + 1)) AS t FROM book GROUP BY loan_id
)
SELECT c.loan_id, (c.t // 12)::INT AS year, (c.t % 12 + 1)::INT AS month, status AS last_status,
       outstanding_amount AS last_outstanding, (c.t - b.t)::INT AS months_since
FROM calendar c ASOF JOIN book b ON b.loan_id = c.loan_id AND b.t <= c.t
WHERE CASE WHEN b.t < c.t THEN status IN ('Active', 'NPA') END
