WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), postings AS (
    SELECT loan_id, year, month, year * 12 + month - 1 AS t, count(*) AS entries,
           coalesce(sum(amount_due), 0) AS due, coalesce(sum(amount_collected), 0) AS collected
    FROM (SELECT DISTINCT * FROM collections)
    GROUP BY ALL
), ledger AS (
    SELECT *, sum(greatest(due, 0)) OVER (PARTITION BY loan_id ORDER BY t)
              - greatest(sum(collected) OVER (PARTITION BY loan_id), 0) AS uncovered
    FROM postings
    WHERE t <= (SELECT max(t) FROM book)
), accounts AS (
    SELECT loan_id, min(t) FILTER (due > 0 AND uncovered > 0.1 * due) AS open_since, max(uncovered) AS owed
    FROM ledger
    WHERE uncovered > 0
    GROUP BY ALL
), loans AS (
    SELECT *, coalesce(list_max([b FOR b IN [30, 60, 90, 180, 360] IF b <= 30 * (t - open_since + 1)]), 0) AS implied
    FROM book LEFT JOIN accounts USING (loan_id)
    WHERE status IN ('Active', 'NPA') AND t = (SELECT max(t) FROM book)
)
SELECT dpd_bucket AS reported_dpd, implied AS implied_dpd, count(*) AS loan_count,
       coalesce(sum(outstanding_amount), 0)::DOUBLE AS outstanding, coalesce(sum(owed), 0)::DOUBLE AS unpaid,
       implied = 30 AS latest_bill_open, implied > dpd_bucket AND implied > 30 AS understated
FROM loans
GROUP BY dpd_bucket, implied
