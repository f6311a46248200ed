-- Silver payments, numbered 1..n in the order of all their columns, NULLs first.
WITH t AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS payment_sequential, payment_type,
         TRY_CAST(payment_installments AS INTEGER) AS payment_installments,
         TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM raw_payments
)
SELECT CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, payment_type NULLS FIRST,
         payment_installments NULLS FIRST, payment_value NULLS FIRST) AS BIGINT) AS payment_id, *
FROM t
