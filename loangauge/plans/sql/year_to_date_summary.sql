WITH postings AS (
    SELECT year, month, sum(amount_due) AS due, sum(amount_collected) AS collected FROM collections GROUP BY ALL
), running AS (
    SELECT year, month,
           coalesce(sum(net_interest_income) OVER so_far, 0)::DOUBLE AS ytd_nii_crores,
           coalesce(sum(opex) OVER so_far, 0)::DOUBLE AS ytd_opex_crores,
           coalesce(sum(provisions) OVER so_far, 0)::DOUBLE AS ytd_provisions_crores,
           coalesce(sum(pat) OVER so_far, 0)::DOUBLE AS ytd_pat_crores,
           coalesce(sum(due) OVER so_far, 0)::DOUBLE AS ytd_due,
           coalesce(sum(collected) OVER so_far, 0)::DOUBLE AS ytd_collected
    FROM profit_loss FULL JOIN postings USING (year, month)
    WINDOW so_far AS (PARTITION BY year ORDER BY month)
)
SELECT *,
       round((100 * ytd_opex_crores / nullif(ytd_nii_crores, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ytd_cost_to_income_pct,
       round((100 * ytd_collected / nullif(ytd_due, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ytd_collection_pct
FROM running
