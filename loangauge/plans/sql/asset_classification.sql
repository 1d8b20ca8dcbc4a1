WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), episodes AS (
    SELECT *, count(*) FILTER (status <> 'NPA') OVER (PARTITION BY loan_id ORDER BY t) AS episode
    FROM book
    WHERE status IN ('Active', 'NPA', 'Closed', 'Written-off')
), classed AS (
    SELECT *, t - min(t) FILTER (status = 'NPA') OVER (PARTITION BY loan_id, episode) AS age,
           CASE WHEN status = 'Active' THEN 1 WHEN age < 12 THEN 2 WHEN age < 24 THEN 3 WHEN age < 48 THEN 4
                ELSE 5 END AS class
    FROM episodes
    WHERE status IN ('Active', 'NPA')
)
SELECT year, month, ['standard', 'substandard', 'doubtful_1', 'doubtful_2', 'doubtful_3'][class] AS asset_class,
       count(*) AS loan_count, coalesce(sum(outstanding_amount), 0)::DOUBLE AS outstanding,
       round(coalesce(sum(outstanding_amount), 0) * [0.004, 0.1, 0.2, 0.3, 0.5][class], 2)::DOUBLE AS provision_due
FROM classed
GROUP BY year, month, class
