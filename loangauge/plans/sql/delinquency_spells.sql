WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), overdue AS (
    SELECT *, t - row_number() OVER (PARTITION BY loan_id ORDER BY t) AS island
    FROM book
    WHERE status IN ('Active', 'NPA') AND dpd_bucket >= 30
), spells AS (
    SELECT loan_id, min(t) AS began, max(t) AS ended, max(dpd_bucket) AS worst_dpd,
           bool_or(status = 'NPA') AS reached_npa
    FROM overdue
    GROUP BY loan_id, island
)
SELECT s.loan_id, row_number() OVER (PARTITION BY s.loan_id ORDER BY began)::INT AS spell_no,
       printf('%04d-%02d', began // 12, began % 12 + 1) AS start_period,
       printf('%04d-%02d', ended // 12, ended % 12 + 1) AS end_period,
       ended - began + 1 AS month_count, worst_dpd, reached_npa,
       CASE WHEN ended = (SELECT max(t) FROM book) THEN 'open'
            WHEN status IN ('Active', 'NPA') AND dpd_bucket < 30 THEN 'cured'
            WHEN status = 'Closed' THEN 'closed'
            WHEN status = 'Written-off' THEN 'written_off'
            ELSE 'unknown' END AS outcome
FROM spells s LEFT JOIN book b ON b.loan_id = s.loan_id AND b.t = ended + 1
