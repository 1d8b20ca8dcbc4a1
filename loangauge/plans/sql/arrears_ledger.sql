WITH postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), ledger AS (
    SELECT *, sum(due - collected) OVER (PARTITION BY loan_id ORDER BY t) AS net_balance FROM postings
), runs AS (
    SELECT *, count(*) FILTER (net_balance <= 0) OVER (PARTITION BY loan_id ORDER BY t) AS run FROM ledger
)
SELECT loan_id, year, month, due AS amount_due, collected AS amount_collected, net_balance,
       (count(*) FILTER (net_balance > 0) OVER (PARTITION BY loan_id, run ORDER BY t))::INT AS months_in_arrears
FROM runs
