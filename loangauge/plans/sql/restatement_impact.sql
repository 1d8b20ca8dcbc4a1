WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), originals AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at) = 1
), months AS (
    SELECT year, month, count(*) AS loan_count, count(*) FILTER (a.loaded_at <> b.loaded_at) AS restated_loans,
           count(*) FILTER (a.status IS DISTINCT FROM b.status) AS status_changes,
           coalesce(sum(a.outstanding_amount) FILTER (a.status IN ('Active', 'NPA')), 0) AS first_book,
           coalesce(sum(b.outstanding_amount) FILTER (b.status IN ('Active', 'NPA')), 0) AS current_book,
           coalesce(sum(a.outstanding_amount) FILTER (a.status = 'NPA'), 0) AS first_npa,
           coalesce(sum(b.outstanding_amount) FILTER (b.status = 'NPA'), 0) AS current_npa
    FROM originals a JOIN book b USING (loan_id, year, month)
    GROUP BY ALL
)
SELECT year, month, loan_count, restated_loans, status_changes,
       round(first_book * 0.01, 2)::DOUBLE AS first_aum_crores,
       round(current_book * 0.01, 2)::DOUBLE AS current_aum_crores,
       round((100 * first_npa / nullif(first_book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS first_gnpa_pct,
       round((100 * current_npa / nullif(current_book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS current_gnpa_pct
FROM months
