WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
)
SELECT p.year, p.month,
       CASE WHEN b.loan_id IS NULL THEN 'none'
            WHEN status IS NULL OR status NOT IN ('Active', 'NPA') THEN 'not_live'
            WHEN dpd_bucket IS NULL THEN 'unknown'
            WHEN dpd_bucket < 30 THEN 'current'
            WHEN dpd_bucket < 60 THEN '30'
            WHEN dpd_bucket < 90 THEN '60'
            ELSE '90+' END AS opening_state,
       count(*) AS loan_count, sum(due)::DOUBLE AS total_due, sum(collected)::DOUBLE AS total_collected,
       round((100 * total_collected / nullif(total_due, 0))::DECIMAL(38, 10), 2)::DOUBLE AS collection_efficiency_pct
FROM postings p ASOF LEFT JOIN book b ON b.loan_id = p.loan_id AND b.t < p.t
GROUP BY p.year, p.month, opening_state
