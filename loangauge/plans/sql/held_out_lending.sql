-- The months that disbursement_forecast predicts, and what was lent in them.
WITH payouts AS (
    SELECT *, year * 12 + month - 1 AS t, max(year * 12 + month - 1) OVER () - 6 AS cut_off FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY year, month, loaded_at DESC) = 1
), ahead AS (
    SELECT DISTINCT product_type, cut_off + unnest([1, 2, 3, 4, 5, 6]) AS t FROM payouts WHERE t <= cut_off
)
SELECT a.product_type, a.t // 12 AS year, a.t % 12 + 1 AS month,
       coalesce(sum(disbursed_amount), 0) / 100 AS actual_crores
FROM ahead a LEFT JOIN payouts p ON p.t = a.t AND p.product_type IS NOT DISTINCT FROM a.product_type
GROUP BY a.product_type, a.t
