WITH book AS (
    SELECT *, year * 12 + month - 1 AS t FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY loaded_at DESC) = 1
), priced AS (
    SELECT loan_id, outstanding_amount, interest_rate,
           [round(CASE WHEN outstanding_amount = 0 THEN 0
                       WHEN r = 0 THEN outstanding_amount / 36
                       WHEN r > -1 THEN outstanding_amount * r / (1 - pow(1 + r, -36))
                  END::DECIMAL(38, 10), 2)::DECIMAL(18, 2)
            FOR r IN [interest_rate / 1200, (interest_rate + 2) / 1200]] AS instalments
    FROM book
    WHERE status IN ('Active', 'NPA') AND t = (SELECT max(t) FROM book)
)
SELECT * EXCLUDE (instalments), instalments[1] AS standard_emi, instalments[2] AS shocked_emi FROM priced
