-- uses: payments_clean
SELECT order_id,
       sum(payment_value::DECIMAL(18, 2))::DOUBLE AS total_payment_value,
       count(*) AS n_payments,
       max(payment_installments) AS installments_max,
       coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '')
           AS payment_type_mix,
       first(payment_type ORDER BY payment_value DESC, payment_type NULLS LAST)
           AS primary_payment_type
FROM payments_clean
GROUP BY order_id
