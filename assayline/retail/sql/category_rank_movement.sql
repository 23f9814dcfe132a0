-- uses: revenue_by_category_month
SELECT t.order_purchase_month, t.product_category_en, t.category_rank_in_month,
       t.revenue_share_of_month * 100 AS share_pct,
       earlier.category_rank_in_month AS previous_rank
FROM revenue_by_category_month t
LEFT JOIN revenue_by_category_month earlier
       ON earlier.product_category_en = t.product_category_en
      AND earlier.order_purchase_month + INTERVAL 1 MONTH = t.order_purchase_month
WHERE t.category_rank_in_month <= 5
