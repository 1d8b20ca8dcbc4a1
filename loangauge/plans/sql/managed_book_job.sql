WITH lines AS (
    SELECT *, coalesce(raw_line = 'loan_id,month,year,product_type,disbursed_amount,outstanding_amount,status,'
                                  || 'customer_segment,geography,interest_rate,emi_amount,dpd_bucket', false)
               AS is_header,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM loan_csv_lines
), checked AS (
    SELECT *, CASE
        WHEN NOT bool_or(line_no = 1 AND is_header) OVER (PARTITION BY file_name) THEN 'header'
        WHEN is_header OR coalesce(raw_line, '') = '' THEN 'skipped'
        WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){12}') THEN 'shape'
        WHEN len([x FOR x IN [f[1], f[2], f[3], f[12]] IF NOT regexp_full_match(x, '-?[0-9]+')]) > 0
          OR len([x FOR x IN [f[5], f[6], f[10], f[11]] IF NOT regexp_full_match(x, '-?[0-9]+([.][0-9][0-9]?)?')]) > 0
          OR len([x FOR x IN [f[1]] IF x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL]) > 0
          OR len([x FOR x IN [f[2], f[3], f[12]] IF x IS NOT NULL AND try_cast(x AS INT) IS NULL]) > 0
          OR len([x FOR x IN [f[5], f[6], f[10], f[11]] IF x IS NOT NULL AND try_cast(x AS DECIMAL(18, 2)) IS NULL]) > 0
            THEN 'type'
        WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL OR try_cast(f[2] AS INT) NOT BETWEEN 1 AND 12 THEN 'key'
        ELSE 'accepted' END AS verdict
    FROM lines
), book AS (
    SELECT 'own' AS source, year, month, status, outstanding_amount, dpd_bucket
    FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
    UNION ALL
    SELECT 'purchased', year, month, status, round(disbursed_amount::DECIMAL(28, 2) * outstanding_factor, 2), dpd_bucket
    FROM loan_tape
    UNION ALL
    SELECT 'partner', f[3]::INT, f[2]::INT, f[7], f[6]::DECIMAL(18, 2), f[12]::INT
    FROM checked
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT, f[2]::INT, f[3]::INT ORDER BY line_id DESC) = 1
), sums AS (
    SELECT year, month, coalesce(source, 'all') AS source,
           count(*) AS row_count, count(*) FILTER (is_live) AS live_loans,
           coalesce(sum(outstanding_amount) FILTER (is_live), 0) AS live,
           coalesce(sum(outstanding_amount) FILTER (status = 'NPA'), 0) AS npa,
           coalesce(sum(outstanding_amount) FILTER (is_live AND dpd_bucket >= 30), 0) AS past_30,
           coalesce(sum(outstanding_amount) FILTER (is_live AND dpd_bucket >= 60), 0) AS past_60,
           coalesce(sum(outstanding_amount) FILTER (is_live AND dpd_bucket >= 90), 0) AS past_90
    FROM (SELECT *, status IN ('Active', 'NPA') AS is_live FROM book) AS rows
    GROUP BY year, month, ROLLUP (rows.source)
)
SELECT year, month, source, row_count, live_loans, round(live * 0.01, 2)::DOUBLE AS aum_crores,
       round((100 * npa / nullif(live, 0))::DECIMAL(38, 10), 2)::DOUBLE AS gnpa_pct,
       round((100 * past_30 / nullif(live, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_30_pct,
       round((100 * past_60 / nullif(live, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_60_pct,
       round((100 * past_90 / nullif(live, 0))::DECIMAL(38, 10), 2)::DOUBLE AS par_90_pct
FROM sums
