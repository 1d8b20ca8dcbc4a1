WITH live AS (
    SELECT year, month, dpd_bucket AS dpd, outstanding_amount AS owed
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
), months AS (
    SELECT year, month, sum(owed) AS book,
           coalesce(sum(owed) FILTER (dpd >= 30), 0) AS past_30,
           coalesce(sum(owed) FILTER (dpd >= 60), 0) AS past_60,
           coalesce(sum(owed) FILTER (dpd >= 90), 0) AS past_90,
           round(coalesce(sum(owed) FILTER (dpd = 0), 0) * 0.01, 2)::DOUBLE AS dpd_0_cr,
           round(coalesce(sum(owed) FILTER (dpd = 30), 0) * 0.01, 2)::DOUBLE AS dpd_30_cr,
           round(coalesce(sum(owed) FILTER (dpd = 60), 0) * 0.01, 2)::DOUBLE AS dpd_60_cr,
           round(coalesce(sum(owed) FILTER (dpd = 90), 0) * 0.01, 2)::DOUBLE AS dpd_90_cr,
           round(coalesce(sum(owed) FILTER (dpd = 180), 0) * 0.01, 2)::DOUBLE AS dpd_180_cr,
           round(coalesce(sum(owed) FILTER (dpd = 360), 0) * 0.01, 2)::DOUBLE AS dpd_360_cr
    FROM live
    GROUP BY ALL
)
SELECT year, month, printf('%04d-%02d', year, month) AS period, round(book * 0.01, 2)::DOUBLE AS total_aum_crores,
       round((100 * past_30 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_30_pct,
       round((100 * past_60 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_60_pct,
       round((100 * past_90 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_90_pct,
       COLUMNS('^dpd_')
FROM months
ORDER BY period
