WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), turns AS (
    SELECT * FROM book
    WHERE status IN ('Active', 'NPA', 'Closed', 'Written-off')
    QUALIFY status = 'NPA' AND lag(status, 1, '') OVER (PARTITION BY loan_id ORDER BY t) <> 'NPA'
), exits AS (
    SELECT * FROM book WHERE status IN ('Active', 'Closed', 'Written-off')
), ages AS (
    SELECT a.product_type, b.status, b.t - a.t AS lasted,
           unnest(range(1, (SELECT max(t) FROM book) - a.t + 1))::INT AS age
    FROM turns a ASOF LEFT JOIN exits b ON b.loan_id = a.loan_id AND b.t > a.t
)
SELECT product_type, age AS months_since_npa, count(*) AS episodes,
       round((100 * count(*) FILTER (lasted <= age AND status = 'Active')
              / episodes)::DECIMAL(38, 10), 2)::DOUBLE AS upgraded_pct,
       round((100 * count(*) FILTER (lasted <= age AND status = 'Closed')
              / episodes)::DECIMAL(38, 10), 2)::DOUBLE AS closed_pct,
       round((100 * count(*) FILTER (lasted <= age AND status = 'Written-off')
              / episodes)::DECIMAL(38, 10), 2)::DOUBLE AS written_off_pct
FROM ages
GROUP BY product_type, age
