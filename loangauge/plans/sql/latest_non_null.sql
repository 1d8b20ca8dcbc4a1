-- arg_max skips the rows in which its value is null.
SELECT loan_id, max(printf('%04d-%02d', year, month)) AS last_period,
       arg_max(status, (year, month, loaded_at)) AS status,
       arg_max(outstanding_amount, (year, month, loaded_at)) AS outstanding_amount,
       arg_max(interest_rate, (year, month, loaded_at)) AS interest_rate,
       arg_max(emi_amount, (year, month, loaded_at)) AS emi_amount,
       arg_max(dpd_bucket, (year, month, loaded_at)) AS dpd_bucket
FROM loan_portfolio
GROUP BY loan_id
