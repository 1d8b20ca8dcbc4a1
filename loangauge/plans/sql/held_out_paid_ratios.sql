-- The bills that collection_ratio_model predicts, and the share of each that was paid.
WITH postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
)
SELECT loan_id, due AS amount_due, least(greatest(collected / due, 0), 1) AS actual_ratio
FROM postings
WHERE due > 0 AND t = (SELECT max(t) FROM postings)
