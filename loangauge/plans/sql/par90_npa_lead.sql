WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), shares AS (
    SELECT product_type, t,
           coalesce(sum(100 * outstanding_amount) FILTER (dpd_bucket >= 90), 0) / sum(100 * outstanding_amount) AS x,
           coalesce(sum(100 * outstanding_amount) FILTER (status = 'NPA'), 0) / sum(100 * outstanding_amount) AS y
    FROM book
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
    HAVING sum(outstanding_amount) > 0
)
SELECT a.product_type, b.t - a.t AS lag_months, count(*) AS pair_count,
       CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.y) > 1 THEN corr(a.x, b.y) END AS correlation
FROM shares a JOIN shares b ON a.product_type IS NOT DISTINCT FROM b.product_type AND b.t - a.t BETWEEN 1 AND 6
GROUP BY ALL
HAVING count(*) >= 3
