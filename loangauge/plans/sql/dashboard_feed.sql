WITH books AS (
    SELECT year, month, sum(outstanding_amount) AS book,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 30), 0) AS past_30,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 60), 0) AS past_60,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 90), 0) AS past_90
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
), lending AS (
    SELECT *, lag(lent) OVER (ORDER BY year, month) AS earlier
    FROM (SELECT year, month, round(sum(disbursed_amount) * 0.01, 2) AS lent FROM loan_portfolio GROUP BY ALL)
), postings AS (
    SELECT year, month, sum(amount_due) AS due, sum(amount_collected) AS collected FROM collections GROUP BY ALL
)
SELECT year, month, printf('%04d-%02d', year, month) AS period,
       round(book * 0.01, 2)::DOUBLE AS aum_crores, lent::DOUBLE AS disbursement_crores,
       round((100 * (lent - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS mom_growth_pct,
       round((100 * past_30 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_30_pct,
       round((100 * past_60 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_60_pct,
       round((100 * past_90 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_90_pct,
       gnpa_pct::DOUBLE AS gnpa_pct, nnpa_pct::DOUBLE AS nnpa_pct, pcr_pct::DOUBLE AS pcr_pct,
       car_pct::DOUBLE AS car_pct, cost_of_funds::DOUBLE AS cost_of_funds,
       round((100 * collected / nullif(due, 0))::DECIMAL(38, 10), 2)::DOUBLE AS collection_efficiency_pct,
       net_interest_income::DOUBLE AS nii_crores, opex::DOUBLE AS opex_crores,
       provisions::DOUBLE AS provisions_crores, pat::DOUBLE AS pat_crores,
       round((100 * opex / nullif(net_interest_income, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cost_to_income_pct,
       round((120000 * net_interest_income / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS nim_annualised_pct
FROM lending
FULL JOIN books USING (year, month)
FULL JOIN postings USING (year, month)
FULL JOIN profit_loss USING (year, month)
FULL JOIN risk_metrics USING (year, month)
