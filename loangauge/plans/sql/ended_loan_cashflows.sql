-- The cash flows for which realised_loan_yield solves.
WITH lives AS (
    SELECT loan_id, min(year * 12 + month) AS start,
           first(disbursed_amount ORDER BY year, month, loaded_at DESC) AS payout,
           last(status ORDER BY year, month, loaded_at) AS final_status
    FROM loan_portfolio
    GROUP BY ALL
), receipts AS (
    SELECT loan_id, year * 12 + month AS t, sum(amount_collected) AS inflow
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
)
SELECT loan_id, final_status, payout, list(inflow ORDER BY t) AS inflows, list(t - start ORDER BY t) AS delays
FROM lives JOIN receipts USING (loan_id)
WHERE final_status IN ('Closed', 'Written-off') AND payout > 0 AND inflow > 0 AND t > start
GROUP BY ALL
