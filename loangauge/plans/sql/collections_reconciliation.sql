WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), matched AS (
    SELECT year, month, entries, due, collected,
           CASE WHEN status IN ('Active', 'NPA') THEN if(entries > 0, 'matched', 'unbilled')
                WHEN entries IS NULL THEN NULL
                WHEN loaded_at IS NOT NULL THEN 'not_live'
                WHEN loan_id IN (SELECT loan_id FROM loan_portfolio) THEN 'missing_month'
                ELSE 'unknown_loan' END AS outcome
    FROM book FULL JOIN postings USING (loan_id, year, month)
)
SELECT year, month, outcome, count(*) AS loan_count, coalesce(sum(entries), 0)::BIGINT AS posting_count,
       coalesce(sum(due), 0)::DOUBLE AS total_due, coalesce(sum(collected), 0)::DOUBLE AS total_collected
FROM matched
WHERE outcome IS NOT NULL
GROUP BY ALL
