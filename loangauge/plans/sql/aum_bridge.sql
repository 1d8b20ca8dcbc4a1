WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), steps AS (
    SELECT coalesce(b.t, a.t + 1) AS t, coalesce(a.status, '') AS was, coalesce(b.status, '') AS now,
           coalesce(a.outstanding_amount, 0) AS earlier, coalesce(b.outstanding_amount, 0) AS later,
           b.t = min(b.t) OVER (PARTITION BY b.loan_id) AS is_first
    FROM book a FULL JOIN book b ON a.loan_id = b.loan_id AND b.t = a.t + 1
), calendar AS (
    SELECT unnest(range(min(t), max(t) + 1)) AS t FROM book
), flagged AS (
    SELECT *, was IN ('Active', 'NPA') AS was_live, now IN ('Active', 'NPA') AS now_live FROM steps
)
SELECT (t // 12)::INT AS year, (t % 12 + 1)::INT AS month,
       coalesce(sum(earlier) FILTER (was_live), 0)::DOUBLE AS opening,
       coalesce(sum(later) FILTER (now_live AND NOT was_live AND is_first), 0)::DOUBLE AS new_loans,
       coalesce(sum(later) FILTER (now_live AND NOT was_live AND NOT is_first), 0)::DOUBLE AS returned,
       coalesce(sum(later - earlier) FILTER (was_live AND now_live), 0)::DOUBLE AS balance_change,
       coalesce(sum(earlier) FILTER (was_live AND now = 'Closed'), 0)::DOUBLE AS closed,
       coalesce(sum(earlier) FILTER (was_live AND now = 'Written-off'), 0)::DOUBLE AS written_off,
       coalesce(sum(earlier) FILTER (was_live AND NOT now_live AND now NOT IN ('Closed', 'Written-off')), 0)::DOUBLE
           AS dropped,
       coalesce(sum(later) FILTER (now_live), 0)::DOUBLE AS closing
FROM calendar LEFT JOIN flagged USING (t)
GROUP BY t
ORDER BY t
