-- The features by which repayment_clusters groups loans.
WITH postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), ratios AS (
    SELECT loan_id, least(greatest(collected / due, 0), 1) AS ratio FROM postings WHERE due > 0
)
SELECT loan_id, avg(ratio) AS mean_ratio, avg((ratio < 1)::INT) AS short_share, avg((ratio = 0)::INT) AS missed_share
FROM ratios
GROUP BY loan_id
HAVING count(*) >= 6
