SELECT year, month, printf('%04d-%02d', year, month) AS period, car_pct::DOUBLE AS car_pct,
       (car_pct - 15)::DOUBLE AS headroom_pct, car_pct >= 15 AS compliant
FROM risk_metrics
ORDER BY period
