WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), months AS (
    SELECT year, month, coalesce(sum(outstanding_amount), 0) / 100 AS aum,
           coalesce(sum(outstanding_amount * interest_rate) FILTER (status = 'Active' AND dpd_bucket >= 30), 0)
               / 100 / 1200 AS interest,
           unnest([0, 100, 200, 300]) AS shock_bps
    FROM book
    WHERE status IN ('Active', 'NPA')
    GROUP BY year, month
), scenarios AS (
    SELECT *, unnest([0, 25, 50]) AS slippage_pct FROM months JOIN profit_loss USING (year, month)
)
SELECT year, month, shock_bps, slippage_pct,
       aum * shock_bps / 120000 AS extra_funding_crores,
       interest * slippage_pct / 100 AS lost_interest_crores,
       net_interest_income - extra_funding_crores - lost_interest_crores AS stressed_nii_crores,
       1200 * stressed_nii_crores / nullif(aum, 0) AS stressed_nim_pct
FROM scenarios
