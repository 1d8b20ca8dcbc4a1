SELECT year, month, printf('%04d-%02d', year, month) AS period,
       gnpa_pct::DOUBLE AS gnpa_pct, pcr_pct::DOUBLE AS pcr_pct, gnpa_pct > 5 AS gnpa_stress,
       CASE WHEN pcr_pct BETWEEN 55 AND 70 THEN 'within' WHEN pcr_pct < 55 THEN 'below'
            WHEN pcr_pct > 70 THEN 'above' END AS pcr_band
FROM risk_metrics
ORDER BY period
