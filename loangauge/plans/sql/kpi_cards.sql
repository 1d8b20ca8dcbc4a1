WITH books AS (
    SELECT year, month, year * 12 + month AS t, sum(outstanding_amount) AS book,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 30), 0) AS past_30,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 60), 0) AS past_60,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 90), 0) AS past_90
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY ALL
), last_book AS (
    SELECT * FROM books WHERE book <> 0 ORDER BY t DESC LIMIT 1
), lending AS (
    SELECT year * 12 + month AS t, round(sum(disbursed_amount) * 0.01, 2) AS lent FROM loan_portfolio GROUP BY ALL
), growth AS (
    SELECT t, lent, lag(lent, 12) OVER (ORDER BY t) AS earlier FROM lending
), efficiency AS (
    SELECT round((100 * sum(amount_collected) / nullif(sum(amount_due), 0))::DECIMAL(38, 10), 2) AS pct
    FROM collections JOIN loan_portfolio USING (loan_id, year, month)
    GROUP BY year, product_type, geography
)
-- arg_max skips null values, which gives each card its own latest month.
SELECT (SELECT round(arg_max(book, t) * 0.01, 2)::DOUBLE FROM books) AS aum_latest_crores,
       (SELECT arg_max(gnpa_pct, year * 12 + month)::DOUBLE FROM risk_metrics) AS gnpa_latest_pct,
       (SELECT arg_max(nnpa_pct, year * 12 + month)::DOUBLE FROM risk_metrics) AS nnpa_latest_pct,
       (SELECT round((avg(pct))::DECIMAL(38, 10), 2)::DOUBLE FROM efficiency) AS collection_eff_avg_pct,
       (SELECT arg_max(round((120000 * net_interest_income / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE, t)
        FROM profit_loss JOIN books USING (year, month)) AS nim_annualised_pct,
       (SELECT arg_max(round((100 * opex / nullif(net_interest_income, 0))::DECIMAL(38, 10), 2)::DOUBLE,
                       year * 12 + month)
        FROM profit_loss) AS cti_latest_pct,
       (SELECT round((100 * past_30 / book)::DECIMAL(38, 10), 2)::DOUBLE FROM last_book) AS par30_latest_pct,
       (SELECT round((100 * past_60 / book)::DECIMAL(38, 10), 2)::DOUBLE FROM last_book) AS par60_latest_pct,
       (SELECT round((100 * past_90 / book)::DECIMAL(38, 10), 2)::DOUBLE FROM last_book) AS par90_latest_pct,
       (SELECT arg_max(round((100 * (lent - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE, t)
        FROM growth) AS yoy_disbursement_pct,
       (SELECT arg_max(pcr_pct, year * 12 + month)::DOUBLE
        FROM risk_metrics JOIN profit_loss USING (year, month)) AS pcr_latest_pct
