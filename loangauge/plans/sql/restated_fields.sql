WITH fields AS (
    SELECT loan_id, year, month, loaded_at,
           unnest(['product_type', 'disbursed_amount', 'outstanding_amount', 'status', 'customer_segment', 'geography',
                   'interest_rate', 'emi_amount', 'dpd_bucket', 'customer_id']) AS field,
           unnest([product_type, disbursed_amount::TEXT, outstanding_amount::TEXT, status, customer_segment, geography,
                   interest_rate::TEXT, emi_amount::TEXT, dpd_bucket::TEXT, customer_id::TEXT]) AS content
    FROM loan_portfolio
), old AS (
    SELECT * FROM fields
    WHERE loaded_at < (SELECT max(make_date(year, month, 1)) FROM loan_portfolio)
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month, field ORDER BY loaded_at DESC) = 1
), new AS (
    SELECT * FROM fields
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month, field ORDER BY loaded_at DESC) = 1
)
SELECT loan_id, year, month, field, old.content AS old_value, new.content AS new_value
FROM old JOIN new USING (loan_id, year, month, field)
WHERE old_value IS DISTINCT FROM new_value
