WITH book AS (
    SELECT * FROM loan_portfolio
    WHERE year * 12 + month = (SELECT max(year * 12 + month) FROM loan_portfolio)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1
), remaining AS (
    SELECT product_type, status, coalesce(outstanding_amount, 0) AS owed,
           CASE WHEN tenure_months BETWEEN 1 AND 240 THEN tenure_months
                WHEN tenure_months > 240 AND tenure_months % 30 = 0 THEN tenure_months // 30
           END - (book.year - agreed.year) * 12 - (book.month - agreed.month) AS months
    FROM book LEFT JOIN loan_agreements AS agreed USING (loan_id)
    WHERE status IN ('Active', 'NPA')
)
SELECT product_type,
       CASE WHEN months <= 0 THEN 'overrun' WHEN months <= 3 THEN 'up to 3' WHEN months <= 6 THEN 'up to 6'
            WHEN months <= 12 THEN 'up to 12' WHEN months <= 36 THEN 'up to 36' WHEN months <= 60 THEN 'up to 60'
            WHEN months > 60 THEN 'over 60' ELSE 'unknown' END AS months_left,
       count(*) AS loan_count, round(sum(owed) * 0.01, 2)::DOUBLE AS aum_crores,
       round((100 * sum(if(status = 'NPA', owed, 0)) / nullif(sum(owed), 0))::DECIMAL(38, 10), 2)::DOUBLE AS gnpa_pct
FROM remaining
GROUP BY ALL
