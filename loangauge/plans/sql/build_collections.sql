WITH balances AS (
    SELECT *, CASE WHEN status IN ('Active', 'NPA') THEN round(disbursed_amount::DECIMAL(28, 2) * outstanding_factor, 2)
                   ELSE 0 END::DECIMAL(18, 2) AS outstanding_amount, interest_rate / 1200 AS r
    FROM loan_tape
), loans AS (
    SELECT *, round(CASE WHEN outstanding_amount = 0 THEN 0
                         WHEN r = 0 THEN outstanding_amount / 36
                         WHEN r > -1 THEN outstanding_amount * r / (1 - pow(1 + r, -36))
                    END::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS emi_amount
    FROM balances
), dues AS (
    SELECT *, if(emi_amount > 0, emi_amount, round(outstanding_amount * 0.035, 2))::DECIMAL(18, 2) AS amount_due,
           CASE WHEN collection_ratio IS NOT NULL
                THEN least(greatest(collection_ratio, 0), 1, if(status = 'NPA', npa_cap, NULL)) END AS ratio
    FROM loans
    WHERE status IN ('Active', 'NPA')
), receipts AS (
    SELECT loan_id, month, year, amount_due,
           round(amount_due::DECIMAL(28, 2) * ratio::DECIMAL(9, 4), 2)::DECIMAL(18, 2) AS amount_collected,
           ratio::DECIMAL(9, 4) AS collection_efficiency
    FROM dues
)
SELECT * FROM receipts
