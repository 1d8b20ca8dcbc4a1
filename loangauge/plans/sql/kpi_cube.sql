WITH cells AS (
    SELECT year, month,
           if(grouping(product_type) = 0, 'P', '-') || if(grouping(customer_segment) = 0, 'S', '-')
               || if(grouping(geography) = 0, 'G', '-') AS grain,
           product_type, customer_segment, geography, count(DISTINCT loan_id) AS loan_count,
           coalesce(sum(outstanding_amount), 0) AS book,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 30), 0) AS past_30,
           coalesce(sum(outstanding_amount) FILTER (dpd_bucket >= 90), 0) AS past_90
    FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    GROUP BY year, month, CUBE (product_type, customer_segment, geography)
)
SELECT * EXCLUDE (book, npa, past_30, past_90), round(book * 0.01, 2)::DOUBLE AS aum_crores,
       round((100 * npa / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS gnpa_pct,
       round((100 * past_30 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_30_pct,
       round((100 * past_90 / nullif(book, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_90_pct
FROM cells
