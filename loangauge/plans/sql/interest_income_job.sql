WITH RECURSIVE book AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), balances AS (
    SELECT loan_id, year, month, status, year * 12 + month AS t, greatest(interest_rate, 0) AS rate,
           if(status IN ('Active', 'NPA') AND outstanding_amount > 0, outstanding_amount, 0) AS balance
    FROM book
), accrued AS (
    SELECT *, row_number() OVER history AS n, lag(t) OVER history AS since,
           coalesce(round((lag(balance::DOUBLE * rate) OVER history * (t - since) / 1200)::DECIMAL(38, 8), 2), 0)
               AS accrual
    FROM balances
    WINDOW history AS (PARTITION BY loan_id ORDER BY t)
), flows AS (
    SELECT *, (SELECT greatest(sum(amount_collected), 0) FROM (SELECT DISTINCT * FROM collections) AS c
               WHERE c.loan_id = a.loan_id AND c.year * 12 + c.month > a.since AND c.year * 12 + c.month <= a.t) AS cash
    FROM accrued AS a
), unpaid(loan_id, n, unpaid) AS (
    SELECT loan_id, n, 0::DECIMAL(38, 2) FROM flows WHERE n = 1
    UNION ALL
    SELECT f.loan_id, f.n, greatest(unpaid + accrual - cash, 0)
    FROM unpaid AS u JOIN flows AS f ON f.loan_id = u.loan_id AND f.n = u.n + 1
), ledger AS (
    SELECT *, if(status IN ('NPA', 'Written-off'), unpaid, 0) AS suspended,
           accrual + lag(suspended, 1, 0) OVER (PARTITION BY loan_id ORDER BY n) - suspended AS earned
    FROM flows JOIN unpaid USING (loan_id, n)
)
SELECT year, month, sum(earned) / 100 AS earned_crores, sum(suspended) / 100 AS suspended_crores,
       sum(balance)::DOUBLE * cost_of_funds / 120000 AS paid_crores, earned_crores - paid_crores AS nii_crores,
       nii_crores - net_interest_income AS gap_crores
FROM ledger LEFT JOIN risk_metrics USING (year, month) LEFT JOIN profit_loss USING (year, month)
GROUP BY year, month, cost_of_funds, net_interest_income
