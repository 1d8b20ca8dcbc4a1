WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), writeoffs AS (
    SELECT * FROM book WHERE status = 'Written-off' QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY t) = 1
), losses AS (
    SELECT printf('%04d-Q%d', year, (month + 2) // 3) AS writeoff_quarter, product_type,
           (SELECT arg_max(b.outstanding_amount, b.t) FROM book b
            WHERE b.loan_id = w.loan_id AND b.t < w.t AND b.status IN ('Active', 'NPA')) AS loss,
           (SELECT sum(collected) FROM postings p WHERE p.loan_id = w.loan_id AND p.t > w.t) AS recovery
    FROM writeoffs w
)
SELECT writeoff_quarter, product_type, count(*) AS loan_count,
       coalesce(sum(loss), 0)::DOUBLE AS written_off, coalesce(sum(recovery), 0)::DOUBLE AS recovered,
       round((100 * recovered / nullif(written_off, 0))::DECIMAL(38, 10), 2)::DOUBLE AS recovery_pct
FROM losses
GROUP BY writeoff_quarter, product_type
