WITH breaches AS (
    SELECT year, month, loan_id, unnest([
        if(status IN ('Active', 'NPA', 'Closed', 'Written-off'), NULL, 'unknown_status'),
        if(dpd_bucket IN (0, 30, 60, 90, 180, 360), NULL, 'unknown_bucket'),
        if(disbursed_amount IS NULL OR outstanding_amount IS NULL, 'missing_amount', NULL),
        if(outstanding_amount < 0, 'negative_balance', NULL),
        if(outstanding_amount > disbursed_amount, 'above_disbursed', NULL),
        if(status IN ('Closed', 'Written-off') AND outstanding_amount <> 0, 'balance_after_end', NULL),
        if(status = 'Active' AND dpd_bucket > 90, 'unflagged_npa', NULL)
    ]) AS rule
    FROM loan_portfolio
)
SELECT year, month, rule, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count
FROM breaches
WHERE rule IS NOT NULL
GROUP BY ALL
