WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), anchors AS (
    SELECT loan_id, t, outstanding_amount AS v FROM book WHERE outstanding_amount IS NOT NULL
), calendar AS (
    SELECT loan_id, unnest(range(min(t), max(t) + 1)) AS t FROM book GROUP BY loan_id
)
SELECT c.loan_id, (c.t // 12)::INT AS year, (c.t % 12 + 1)::INT AS month,
       coalesce(a.v + (b.v - a.v) * (c.t - a.t) / (b.t - a.t), a.v, b.v) AS balance,
       coalesce(a.t = c.t, false) AS is_anchor
FROM calendar c
ASOF LEFT JOIN anchors a ON a.loan_id = c.loan_id AND a.t <= c.t
ASOF LEFT JOIN anchors b ON b.loan_id = c.loan_id AND b.t > c.t
