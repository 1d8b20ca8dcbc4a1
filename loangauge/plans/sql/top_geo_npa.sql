WITH places AS (
    SELECT geography, round(sum(outstanding_amount) * 0.01, 2) AS owed, count(*) AS npa_rows
    FROM loan_portfolio
    WHERE status = 'NPA'
    GROUP BY ALL
)
SELECT geography, owed::DOUBLE AS npa_outstanding_crores, npa_rows AS npa_loan_count,
       round((100 * owed / nullif(sum(owed) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE AS npa_contribution_pct,
       rank() OVER (ORDER BY owed DESC NULLS LAST) AS npa_rank
FROM places
ORDER BY npa_contribution_pct DESC NULLS LAST, owed DESC NULLS LAST, geography NULLS LAST
LIMIT 5
