WITH balances AS (
    SELECT *, CASE WHEN status IN ('Active', 'NPA') THEN round(disbursed_amount::DECIMAL(28, 2) * outstanding_factor, 2)
                   ELSE 0 END::DECIMAL(18, 2) AS outstanding_amount, interest_rate / 1200 AS r
    FROM loan_tape
), loans AS (
    SELECT *, round(CASE WHEN outstanding_amount = 0 THEN 0
                         WHEN r = 0 THEN outstanding_amount / 36
                         WHEN r > -1 THEN outstanding_amount * r / (1 - pow(1 + r, -36))
                    END::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS emi_amount
    FROM balances
), dues AS (
    SELECT *, if(emi_amount > 0, emi_amount, round(outstanding_amount * 0.035, 2))::DECIMAL(18, 2) AS amount_due,
           CASE WHEN collection_ratio IS NOT NULL
                THEN least(greatest(collection_ratio, 0), 1, if(status = 'NPA', npa_cap, NULL)) END AS ratio
    FROM loans
    WHERE status IN ('Active', 'NPA')
), receipts AS (
    SELECT loan_id, month, year, amount_due,
           round(amount_due::DECIMAL(28, 2) * ratio::DECIMAL(9, 4), 2)::DECIMAL(18, 2) AS amount_collected,
           ratio::DECIMAL(9, 4) AS collection_efficiency
    FROM dues
), costed AS (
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
), prepared AS (
    SELECT 'loan_portfolio' AS table_name, year, month, outstanding_amount AS a, emi_amount AS b FROM loans
    UNION ALL SELECT 'collections', year, month, amount_due, amount_collected FROM receipts
    UNION ALL SELECT 'profit_loss', year, month, provisions, pat FROM costed
    UNION ALL SELECT 'risk_metrics', year, month, gnpa_pct, nnpa_pct FROM paths
)
SELECT table_name, year, month, count(*) AS row_count,
       coalesce(sum(a), 0) AS first_total, coalesce(sum(b), 0) AS second_total
FROM prepared
GROUP BY ALL
