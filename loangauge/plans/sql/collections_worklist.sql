WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), candidates AS (
    SELECT geography, b.loan_id, dpd_bucket, outstanding_amount, sum(due - collected) AS arrears,
           max(printf('%04d-%02d', p.year, p.month)) FILTER (collected > 0) AS last_paid_period
    FROM book b JOIN postings p ON p.loan_id = b.loan_id AND p.t <= b.t
    WHERE status IN ('Active', 'NPA') AND dpd_bucket >= 30 AND b.t = (SELECT max(t) FROM book)
    GROUP BY ALL
)
SELECT geography, row_number() OVER (PARTITION BY geography ORDER BY arrears DESC, loan_id)::INT AS position,
       * EXCLUDE (geography)
FROM candidates
WHERE arrears > 0
QUALIFY position <= 100
