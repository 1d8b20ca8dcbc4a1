WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
)
SELECT b.loan_id, b.year, b.month, outstanding_amount, sum(due - collected) AS shortfall,
       round((100 * sum(collected) / sum(due))::DECIMAL(38, 10), 2)::DOUBLE AS paid_pct
FROM book b JOIN postings p ON p.loan_id = b.loan_id AND p.t BETWEEN b.t - 2 AND b.t
WHERE status = 'Active' AND dpd_bucket = 0 AND due > 0 AND collected < due
GROUP BY ALL
HAVING count(*) = 3
