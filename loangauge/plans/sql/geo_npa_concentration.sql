WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), places AS (
    SELECT year, month, geography, coalesce(sum(outstanding_amount), 0) AS live,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa
    FROM book
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * live / nullif(sum(live) OVER (PARTITION BY year, month), 0) AS of_book,
           100 * npa / nullif(sum(npa) OVER (PARTITION BY year, month), 0) AS of_npa
    FROM places
)
SELECT year, month, geography,
       round((of_book)::DECIMAL(38, 10), 2)::DOUBLE AS aum_share_pct,
       round((of_npa)::DECIMAL(38, 10), 2)::DOUBLE AS npa_share_pct,
       round((of_npa / nullif(of_book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS concentration,
       rank() OVER (PARTITION BY year, month ORDER BY npa DESC) AS npa_rank
FROM shares
