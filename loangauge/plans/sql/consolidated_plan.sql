WITH costed AS (
    SELECT unit_id, month, year, net_interest_income,
           round(net_interest_income * opex_ratio, 2)::DECIMAL(18, 2) AS opex,
           round(net_interest_income * provision_ratio, 2)::DECIMAL(18, 2) AS provisions,
           (net_interest_income - opex - provisions)::DECIMAL(18, 2) AS pbt,
           if(pbt < 0, 0, round(pbt * 0.25, 2))::DECIMAL(18, 2) AS tax,
           (pbt - tax)::DECIMAL(18, 2) AS pat
    FROM income_plans LEFT JOIN plan_ratios USING (unit_id, year)
), anchors AS (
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
), accounts AS (
    SELECT year, month, sum(net_interest_income)::DOUBLE AS net_interest_income, sum(opex)::DOUBLE AS opex,
           sum(provisions)::DOUBLE AS provisions, sum(pat)::DOUBLE AS pat
    FROM costed
    GROUP BY ALL
), ratios AS (
    SELECT year, month, round((avg(gnpa_pct))::DECIMAL(38, 10), 2)::DOUBLE AS gnpa_pct,
           round((avg(nnpa_pct))::DECIMAL(38, 10), 2)::DOUBLE AS nnpa_pct
    FROM paths
    GROUP BY ALL
)
SELECT year, month, net_interest_income, opex, provisions, pat,
       if(net_interest_income = 0, 0, round((100 * pat / nullif(net_interest_income, 0))::DECIMAL(38, 10), 2)::DOUBLE)
           AS net_margin,
       gnpa_pct, nnpa_pct
FROM accounts FULL JOIN ratios USING (year, month)
ORDER BY year, month
