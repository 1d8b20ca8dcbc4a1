WITH RECURSIVE book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), states AS (
    SELECT *, status IN ('Active', 'NPA') AS live,
           CASE WHEN status IN ('Closed', 'Written-off') THEN status
                WHEN status IN ('Active', 'NPA')
                THEN list_max([b FOR b IN [0, 30, 60, 90, 180, 360] IF b <= dpd_bucket])::VARCHAR END AS state
    FROM book
), moves AS (
    SELECT a.*, b.state AS to_state
    FROM states a JOIN states b ON a.loan_id = b.loan_id AND b.t = a.t + 1
    WHERE a.live AND a.state IS NOT NULL AND b.state IS NOT NULL
), chances AS (
    SELECT product_type, state, to_state, count(*) / sum(count(*)) OVER (PARTITION BY product_type, state) AS chance
    FROM moves
    GROUP BY product_type, state, to_state
), projected AS (
    SELECT product_type, 0 AS months_ahead, state, count(*)::DOUBLE AS loans, sum(outstanding_amount)::DOUBLE AS owed
    FROM states
    WHERE live AND state IS NOT NULL AND outstanding_amount > 0 AND t = (SELECT max(t) FROM book)
    GROUP BY product_type, state
    UNION ALL
    SELECT p.product_type, months_ahead + 1, coalesce(to_state, p.state),
           sum(loans * coalesce(chance, 1)), sum(owed * coalesce(chance, 1))
    FROM projected p LEFT JOIN chances c ON c.product_type IS NOT DISTINCT FROM p.product_type AND c.state = p.state
    WHERE months_ahead < 12
    GROUP BY ALL
), padded AS (
    SELECT * FROM projected
    UNION ALL
    SELECT product_type, months_ahead, unnest(['0', '30', '60', '90', '180', '360', 'Closed', 'Written-off']), 0, 0
    FROM projected
)
SELECT product_type, months_ahead, state, sum(loans) AS expected_loans, sum(owed) AS expected_outstanding
FROM padded
WHERE months_ahead > 0
GROUP BY ALL
