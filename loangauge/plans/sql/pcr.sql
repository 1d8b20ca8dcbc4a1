SELECT year, month, printf('%04d-%02d', year, month) AS period,
       gnpa_pct::DOUBLE AS gnpa_pct, nnpa_pct::DOUBLE AS nnpa_pct, pcr_pct::DOUBLE AS pcr_from_metrics,
       provisions::DOUBLE AS monthly_provisions_cr,
       (SELECT sum(e.provisions) FROM profit_loss e WHERE e.year * 12 + e.month <= r.year * 12 + r.month)::DOUBLE
           AS cumulative_provisions_cr
FROM risk_metrics r JOIN profit_loss USING (year, month)
ORDER BY period
