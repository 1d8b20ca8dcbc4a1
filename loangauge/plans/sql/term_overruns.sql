WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), terms AS (
    SELECT loan_id, CASE WHEN tenure_months BETWEEN 1 AND 240 THEN tenure_months
                         WHEN tenure_months > 240 AND tenure_months % 30 = 0 THEN tenure_months // 30
                    END AS term_months,
           year * 12 + month - 1 + term_months AS maturity
    FROM loan_agreements
)
SELECT loan_id, year, month, if(term_months IS NULL, 'unknown_term', 'overrun') AS finding, term_months,
       printf('%04d-%02d', maturity // 12, maturity % 12 + 1) AS maturity_period,
       year * 12 + month - 1 - maturity AS months_over, status, outstanding_amount
FROM book LEFT JOIN terms USING (loan_id)
WHERE status IN ('Active', 'NPA')
QUALIFY months_over >= 0
     OR term_months IS NULL AND row_number() OVER (PARTITION BY loan_id ORDER BY year DESC, month DESC) = 1
