-- The counts that approx_distinct_borrowers estimates.
WITH live AS (
    SELECT *, year * 12 + month AS t FROM loan_portfolio WHERE status IN ('Active', 'NPA') AND customer_id IS NOT NULL
)
SELECT m.year, m.month, m.geography, count(DISTINCT customer_id) AS borrowers,
       count(DISTINCT customer_id) FILTER (dpd_bucket >= 30) AS overdue_borrowers
FROM (SELECT DISTINCT year, month, t, geography FROM live) m
JOIN live r ON r.geography IS NOT DISTINCT FROM m.geography AND r.t BETWEEN m.t - 11 AND m.t
GROUP BY ALL
