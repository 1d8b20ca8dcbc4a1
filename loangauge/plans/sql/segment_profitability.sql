WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), weights AS (
    SELECT *, outstanding_amount::DOUBLE AS owed, if(status = 'NPA', owed, 0) AS npa,
           if(status = 'Active' AND interest_rate > 0, owed * interest_rate, 0) AS interest
    FROM book JOIN profit_loss USING (year, month)
    WHERE status IN ('Active', 'NPA') AND outstanding_amount > 0
), shares AS (
    SELECT *, owed / sum(owed) OVER months AS by_balance,
           net_interest_income * coalesce(interest / nullif(sum(interest) OVER months, 0), by_balance) AS income,
           opex / count(*) OVER months AS costs,
           provisions * coalesce(npa / nullif(sum(npa) OVER months, 0), by_balance) AS provided
    FROM weights
    WINDOW months AS (PARTITION BY year, month)
)
SELECT year, month, product_type, customer_segment, geography, count(*) AS loan_count, sum(owed) / 100 AS aum_crores,
       sum(income) AS nii_crores, sum(costs) AS opex_crores, sum(provided) AS provisions_crores,
       nii_crores - opex_crores - provisions_crores AS pbt_crores,
       1200 * nii_crores / aum_crores AS nim_pct, 1200 * pbt_crores / aum_crores AS return_pct
FROM shares
GROUP BY year, month, product_type, customer_segment, geography
