WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), loans AS (
    SELECT min(t) AS start, arg_min(coalesce(disbursed_amount, 0), t) AS amount,
           min(t) FILTER (status IN ('NPA', 'Written-off')) - min(t) AS bad_age
    FROM book
    GROUP BY loan_id
), observed AS (
    SELECT *, unnest(range((SELECT max(t) FROM book) - start + 1))::INT AS age FROM loans
)
SELECT printf('%04d-Q%d', start // 12, start % 12 // 3 + 1) AS vintage, age AS months_on_book,
       count(*) AS loan_count, count(*) FILTER (bad_age <= age) AS bad_loans,
       round((100 * bad_loans / loan_count)::DECIMAL(38, 10), 2)::DOUBLE AS bad_loans_pct,
       round((100 * coalesce(sum(amount) FILTER (bad_age <= age), 0)
              / nullif(sum(amount), 0))::DECIMAL(38, 10), 2)::DOUBLE AS bad_amount_pct
FROM observed
GROUP BY vintage, age
