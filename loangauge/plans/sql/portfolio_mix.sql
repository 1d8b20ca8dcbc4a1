WITH live AS (
    SELECT * FROM loan_portfolio
    WHERE status IN ('Active', 'NPA')
    QUALIFY rank() OVER (ORDER BY year DESC, month DESC) = 1
), members AS (
    SELECT 'customer_segment' AS dimension, customer_segment AS member, coalesce(sum(outstanding_amount), 0) AS book
    FROM live GROUP BY customer_segment
    UNION ALL
    SELECT 'geography', geography, coalesce(sum(outstanding_amount), 0) FROM live GROUP BY geography
)
SELECT dimension, member, round(book * 0.01, 2)::DOUBLE AS aum_crores,
       round((100 * book / nullif(sum(book) OVER (PARTITION BY dimension), 0))::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM members
