WITH book AS (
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
), cells AS (
    SELECT year, month, state AS from_state, to_state, count(*) AS loan_count,
           coalesce(sum(outstanding_amount), 0)::DOUBLE AS outstanding
    FROM moves
    GROUP BY ALL
)
SELECT *,
       round((100 * loan_count
              / sum(loan_count) OVER (PARTITION BY year, month, from_state))::DECIMAL(38, 10), 2)::DOUBLE
           AS roll_pct
FROM cells
