-- uses: order_revenue_fact, delivery_order_fact
WITH statuses AS (
    SELECT unnest(['created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered',
                   'unavailable', 'canceled']) AS listed
)
SELECT table_name, rule_name, rows_checked, rows_checked - rows_passed AS rows_failed
FROM (
    SELECT 'payments_clean', 'valid_payment_type', count(*),
           count(*) FILTER (
               WHERE payment_type
                     IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
           )
    FROM payments_clean
    UNION ALL
    SELECT 'payments_clean', 'installments_non_negative', count(*),
           count(*) FILTER (WHERE payment_installments >= 0)
    FROM payments_clean
    UNION ALL
    SELECT 'order_revenue_fact', 'payment_reconciles_within_5_pct', count(*),
           count(*) FILTER (
               WHERE abs(payment_reconciliation_delta)::DECIMAL(18, 2)
                     < 0.05 * greatest(revenue_total, 1)::DECIMAL(18, 2)
           )
    FROM order_revenue_fact
    UNION ALL
    SELECT 'order_revenue_fact', 'valid_order_status', count(*), count(listed)
    FROM order_revenue_fact LEFT JOIN statuses ON listed = order_status
    UNION ALL
    SELECT 'delivery_order_fact', 'customer_id_not_null', count(*), count(customer_id)
    FROM delivery_order_fact
    UNION ALL
    SELECT 'delivery_order_fact', 'valid_order_status', count(*), count(listed)
    FROM delivery_order_fact LEFT JOIN statuses ON listed = order_status
    UNION ALL
    SELECT 'geo_zip_lookup', 'valid_state', count(*), count(*) FILTER (WHERE length(geo_state) = 2)
    FROM geo_zip_lookup
) counts(table_name, rule_name, rows_checked, rows_passed)
