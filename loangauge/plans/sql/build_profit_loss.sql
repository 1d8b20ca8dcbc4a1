WITH costed AS (
    SELECT unit_id, month, year, net_interest_income,
           round(net_interest_income * opex_ratio, 2)::DECIMAL(18, 2) AS opex,
           round(net_interest_income * provision_ratio, 2)::DECIMAL(18, 2) AS provisions,
           (net_interest_income - opex - provisions)::DECIMAL(18, 2) AS pbt,
           if(pbt < 0, 0, round(pbt * 0.25, 2))::DECIMAL(18, 2) AS tax,
           (pbt - tax)::DECIMAL(18, 2) AS pat
    FROM income_plans LEFT JOIN plan_ratios USING (unit_id, year)
)
SELECT *,
       if(net_interest_income = 0, 0, round((100 * pat / nullif(net_interest_income, 0))::DECIMAL(38, 10), 2))
           ::DECIMAL(18, 2) AS net_margin
FROM costed
