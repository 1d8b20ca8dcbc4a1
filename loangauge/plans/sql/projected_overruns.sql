WITH book AS (
    SELECT *, year * 12 + month - 1 AS number FROM loan_portfolio
    WHERE year * 12 + month = (SELECT max(year * 12 + month) FROM loan_portfolio)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1
), terms AS (
    SELECT loan_id, year * 12 + month - 1 + CASE
               WHEN tenure_months BETWEEN 1 AND 240 THEN tenure_months
               WHEN tenure_months > 240 AND tenure_months % 30 = 0 THEN tenure_months // 30
           END AS maturity
    FROM loan_agreements
), projected AS (
    SELECT *, outstanding_amount::DOUBLE AS owed, emi_amount::DOUBLE AS paid,
           if(interest_rate > -1200, interest_rate::DOUBLE / 1200, NULL) AS rate,
           if(maturity < number, 0, maturity - number) AS months_left,
           CASE WHEN owed <= 0 THEN 0
                WHEN paid <= 0 OR 1200 * emi_amount <= outstanding_amount::DECIMAL(38, 2) * interest_rate THEN NULL
                WHEN rate = 0 THEN ceil(owed / paid - 1e-9)
                ELSE ceil(ln(paid / (paid - owed * rate)) / ln(1 + rate) - 1e-9)
           END::BIGINT AS months_needed,
           pow(1 + rate, months_left) AS growth,
           if(rate = 0, owed - paid * months_left, owed * growth - paid * (growth - 1) / rate) AS balloon
    FROM book LEFT JOIN terms USING (loan_id)
    WHERE status IN ('Active', 'NPA')
)
SELECT loan_id, product_type, outstanding_amount,
       printf('%04d-%02d', maturity // 12, maturity % 12 + 1) AS maturity_period, months_left, months_needed,
       round(try_cast(if(balloon < 0, 0, balloon) AS DECIMAL(38, 6)), 2)::DECIMAL(38, 2) AS balloon_amount,
       CASE WHEN owed <= 0 OR months_needed <= months_left THEN 'on_time'
            WHEN owed + paid + rate + months_left IS NULL THEN 'unknown'
            WHEN months_needed IS NULL THEN 'never'
            ELSE 'late'
       END AS outlook
FROM projected
