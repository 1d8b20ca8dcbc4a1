WITH anchors AS (
    SELECT DISTINCT unit_id, year * 12 + month - 1 AS t, gnpa_pct AS v FROM gnpa_anchors WHERE gnpa_pct IS NOT NULL
), calendar AS (
    SELECT unit_id, unnest(range(2022 * 12, 2025 * 12)) AS t FROM (SELECT DISTINCT unit_id FROM anchors)
), gross AS (
    SELECT c.unit_id, (c.t % 12 + 1)::INT AS month, (c.t // 12)::INT AS year,
           round(coalesce(a.v + (b.v - a.v) * (c.t - a.t) / (b.t - a.t), a.v, b.v)::DECIMAL(38, 10), 2) AS gnpa
    FROM calendar c
    ASOF LEFT JOIN anchors a ON a.unit_id = c.unit_id AND a.t <= c.t
    ASOF LEFT JOIN anchors b ON b.unit_id = c.unit_id AND b.t > c.t
), paths AS (
    SELECT unit_id, month, year, gnpa::DECIMAL(18, 2) AS gnpa_pct,
           round(gnpa * nnpa_ratio, 2)::DECIMAL(18, 2) AS nnpa_pct
    FROM gross LEFT JOIN plan_ratios USING (unit_id, year)
)
SELECT * FROM paths
