WITH plans AS (
    SELECT unit_id, product_type, sum(base_amount)::DOUBLE AS base, unnest(range(2022 * 12, 2025 * 12)) AS t
    FROM (SELECT DISTINCT * FROM volume_plans)
    GROUP BY unit_id, product_type
)
SELECT unit_id, product_type, (t // 12)::INT AS year, (t % 12 + 1)::INT AS month,
       base * (1 + 0.18::DOUBLE * (year - 2022)) * (1 + 0.08 * sin(2 * pi() * month / 12)) AS projected_amount
FROM plans
