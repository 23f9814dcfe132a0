-- uses: items_per_order, payments_per_order, customer_geo
SELECT order_id, customer_id,
       lower(trim(o.order_status, ' ')) AS order_status,
       order_purchase_timestamp AS order_purchase_ts,
       n_items, gross_revenue, freight_total, revenue_total,
       total_payment_value, n_payments, installments_max, payment_type_mix, primary_payment_type,
       customer_unique_id, customer_state, customer_city_std,
       timezone('UTC', order_purchase_timestamp)::DATE AS order_purchase_date,
       date_trunc('month', order_purchase_date)::DATE AS order_purchase_month,
       year(order_purchase_date)::INT AS order_purchase_year,
       (revenue_total::DECIMAL(18, 2) - coalesce(total_payment_value, 0)::DECIMAL(18, 2))::DOUBLE
           AS payment_reconciliation_delta,
       if(lower(trim(o.order_status, ' ')) IN ('canceled', 'unavailable'), 0, 1)
           AS is_revenue_recognised
FROM raw_orders o
JOIN items_per_order USING (order_id)
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN customer_geo USING (customer_id)
