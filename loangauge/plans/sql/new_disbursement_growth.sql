WITH payouts AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY year, month, loaded_at DESC) = 1
), months AS (
    SELECT product_type, year, month, year * 12 + month AS t, count(*) AS new_loans,
           round(sum(disbursed_amount) * 0.01, 2) AS lent
    FROM payouts
    GROUP BY ALL
)
SELECT m.product_type, m.year, m.month, m.new_loans, m.lent::DOUBLE AS disbursement_crores,
       round((100 * (m.lent - a.lent) / nullif(a.lent, 0))::DECIMAL(38, 10), 2)::DOUBLE AS mom_growth_pct,
       round((100 * (m.lent - b.lent) / nullif(b.lent, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_pct
FROM months m
LEFT JOIN months a ON a.product_type IS NOT DISTINCT FROM m.product_type AND a.t = m.t - 1
LEFT JOIN months b ON b.product_type IS NOT DISTINCT FROM m.product_type AND b.t = m.t - 12
