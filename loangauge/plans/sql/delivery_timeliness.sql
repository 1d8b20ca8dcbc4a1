WITH arrivals AS (
    SELECT year, month, min(loaded_at)::DATE - last_day(make_date(year, month, 1)) AS first_delay,
           max(loaded_at)::DATE - last_day(make_date(year, month, 1)) AS last_delay
    FROM loan_portfolio
    GROUP BY loan_id, year, month
)
SELECT year, month, count(*) AS loan_count, count(*) FILTER (first_delay > 5) AS late_loans,
       round((100 - 100 * late_loans / loan_count)::DECIMAL(38, 10), 2)::DOUBLE AS on_time_pct,
       max(first_delay)::INT AS days_until_complete, max(last_delay)::INT AS days_until_final
FROM arrivals
GROUP BY year, month
ORDER BY year, month
