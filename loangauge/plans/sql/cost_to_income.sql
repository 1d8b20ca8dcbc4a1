SELECT year, month, printf('%04d-%02d', year, month) AS period,
       net_interest_income::DOUBLE AS nii_crores, opex::DOUBLE AS opex_crores, provisions::DOUBLE AS provisions_crores,
       pat::DOUBLE AS pat_crores, net_margin::DOUBLE AS net_margin_pct,
       round((100 * opex_crores / nullif(nii_crores, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cost_to_income_pct
FROM profit_loss
ORDER BY period
