SELECT round(coalesce(sum(outstanding_amount) FILTER (dpd_bucket = 0), 0) * 0.01, 2)::DOUBLE AS dpd_0_cr,
       round(coalesce(sum(outstanding_amount) FILTER (dpd_bucket = 30), 0) * 0.01, 2)::DOUBLE AS dpd_30_cr,
       round(coalesce(sum(outstanding_amount) FILTER (dpd_bucket = 60), 0) * 0.01, 2)::DOUBLE AS dpd_60_cr,
       round(coalesce(sum(outstanding_amount) FILTER (dpd_bucket = 90), 0) * 0.01, 2)::DOUBLE AS dpd_90_cr,
       round(coalesce(sum(outstanding_amount) FILTER (dpd_bucket = 180), 0) * 0.01, 2)::DOUBLE AS dpd_180_cr,
       round(coalesce(sum(outstanding_amount) FILTER (dpd_bucket = 360), 0) * 0.01, 2)::DOUBLE AS dpd_360_cr
FROM loan_portfolio
WHERE status IN ('Active', 'NPA')
GROUP BY year, month
ORDER BY year DESC, month DESC
LIMIT 1
