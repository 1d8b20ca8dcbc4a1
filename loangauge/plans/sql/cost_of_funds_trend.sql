SELECT year, month, printf('%04d-%02d', year, month) AS period, cost_of_funds::DOUBLE AS cost_of_funds
FROM risk_metrics
ORDER BY period
