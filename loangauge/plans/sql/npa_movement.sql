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
)
SELECT (t // 12)::INT AS year, (t % 12 + 1)::INT AS month,
       coalesce(sum(earlier) FILTER (was = 'NPA'), 0)::DOUBLE AS opening,
       coalesce(sum(later) FILTER (now = 'NPA' AND was <> 'NPA'), 0)::DOUBLE AS additions,
       coalesce(sum(later - earlier) FILTER (was = 'NPA' AND now = 'NPA'), 0)::DOUBLE AS balance_change,
       coalesce(sum(earlier) FILTER (was = 'NPA' AND now = 'Active'), 0)::DOUBLE AS upgraded,
       coalesce(sum(earlier) FILTER (was = 'NPA' AND now = 'Closed'), 0)::DOUBLE AS closed,
       coalesce(sum(earlier) FILTER (was = 'NPA' AND now = 'Written-off'), 0)::DOUBLE AS written_off,
       coalesce(sum(earlier) FILTER (was = 'NPA' AND now NOT IN ('NPA', 'Active', 'Closed', 'Written-off')), 0)::DOUBLE
           AS dropped,
       coalesce(sum(later) FILTER (now = 'NPA'), 0)::DOUBLE AS closing,
       round((100 * coalesce(sum(earlier) FILTER (was = 'Active' AND now = 'NPA'), 0)
              / nullif(sum(earlier) FILTER (was = 'Active'), 0))::DECIMAL(38, 10), 2)::DOUBLE AS slippage_pct
FROM calendar LEFT JOIN steps USING (t)
GROUP BY t
ORDER BY t
