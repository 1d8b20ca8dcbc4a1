WITH payouts AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY year, month, loaded_at DESC) = 1
), plans AS (
    SELECT product_type, coalesce(sum(base_amount), 0) / 100 AS base, unnest(range(2022 * 12, 2025 * 12)) AS t
    FROM (SELECT DISTINCT * FROM volume_plans)
    GROUP BY product_type
), sides AS (
    SELECT product_type, (t // 12)::INT AS year, (t % 12 + 1)::INT AS month,
           base * (1 + 0.18::DOUBLE * (year - 2022)) * (1 + 0.08 * sin(2 * pi() * month / 12)) AS planned, 0.00 AS lent
    FROM plans
    UNION ALL
    SELECT product_type, year, month, 0, disbursed_amount FROM payouts
), months AS (
    SELECT product_type, year, month, sum(planned) AS planned_crores, coalesce(sum(lent), 0) / 100 AS actual_crores
    FROM sides
    GROUP BY ALL
)
SELECT *, 100 * actual_crores / nullif(planned_crores, 0) AS attainment_pct,
       100 * sum(actual_crores) OVER so_far / nullif(sum(planned_crores) OVER so_far, 0) AS ytd_attainment_pct
FROM months
WINDOW so_far AS (PARTITION BY product_type, year ORDER BY month)
