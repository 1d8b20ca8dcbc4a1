WITH book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), latest AS (
    SELECT max(year * 12 + month) AS latest FROM loan_portfolio
), billed AS (
    SELECT loan_id, coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections), latest
    WHERE year * 12 + month <= latest
    GROUP BY ALL
), priced AS (
    SELECT loan_id, product_type, interest_rate,
           round(least(greatest(100 * (due - collected) / due, 0), 100)::DECIMAL(38, 10), 2)::DOUBLE AS unpaid_pct
    FROM book JOIN billed USING (loan_id), latest
    WHERE year * 12 + month = latest AND status IN ('Active', 'NPA') AND interest_rate IS NOT NULL AND due > 0
)
SELECT own.*, count(*) - 1 AS peer_count,
       count(*) FILTER (peer.unpaid_pct < own.unpaid_pct AND peer.interest_rate > own.interest_rate) AS safer_dearer,
       count(*) FILTER (peer.unpaid_pct > own.unpaid_pct AND peer.interest_rate < own.interest_rate) AS riskier_cheaper
FROM priced AS own JOIN priced AS peer ON own.product_type IS NOT DISTINCT FROM peer.product_type
GROUP BY ALL
