WITH months AS (
    SELECT year, month, round(sum(disbursed_amount) * 0.01, 2)::DOUBLE AS lent,
           row_number() OVER (ORDER BY year, month) AS n
    FROM loan_portfolio
    GROUP BY year, month
)
SELECT m.year, m.month, printf('%04d-%02d', m.year, m.month) AS period,
       m.lent AS disbursement_crores, a.lent AS prev_month_dis, b.lent AS prev_year_dis,
       round((100 * (m.lent - a.lent) / nullif(a.lent, 0))::DECIMAL(38, 10), 2)::DOUBLE AS mom_growth_pct,
       round((100 * (m.lent - b.lent) / nullif(b.lent, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_pct
FROM months m LEFT JOIN months a ON a.n = m.n - 1 LEFT JOIN months b ON b.n = m.n - 12
ORDER BY period
