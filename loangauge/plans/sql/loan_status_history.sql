WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY year, month)
              - row_number() OVER (PARTITION BY loan_id, status, dpd_bucket ORDER BY year, month) AS island
    FROM book
), spans AS (
    SELECT loan_id, status, dpd_bucket, min(make_date(year, month, 1)) AS valid_from, count(*) AS months_reported
    FROM islands
    GROUP BY loan_id, status, dpd_bucket, island
)
SELECT loan_id, status, dpd_bucket, valid_from,
       lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to, months_reported
FROM spans
