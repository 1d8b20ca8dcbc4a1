WITH postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), cash AS (
    SELECT loan_id, greatest(sum(collected), 0) AS cash FROM postings GROUP BY ALL
), instalments AS (
    SELECT *, greatest(cash - (sum(due) OVER (PARTITION BY loan_id ORDER BY t) - due), 0) AS cash_left
    FROM postings JOIN cash USING (loan_id)
    WHERE due > 0
)
SELECT loan_id, year, month, due AS amount_due, due - cash_left AS unpaid_amount,
       (SELECT max(t) FROM postings) - t AS age_months
FROM instalments
WHERE cash_left < due
