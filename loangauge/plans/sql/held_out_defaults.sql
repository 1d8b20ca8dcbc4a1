-- The loans that npa_risk_model scores, and what became of them.
WITH book AS (
    SELECT *, year * 12 + month - max(year * 12 + month) OVER () + 6 AS since_cut_off FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
)
SELECT loan_id, count(*) FILTER (since_cut_off > 0 AND status IN ('NPA', 'Written-off')) > 0 AS went_bad
FROM book
GROUP BY loan_id
HAVING bool_or(since_cut_off = 0 AND status = 'Active')
