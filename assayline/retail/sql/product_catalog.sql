SELECT product_id, product_category_name, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm,
       coalesce(product_category_name_english, product_category_name, 'unknown')
           AS product_category_en
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
WHERE product_id IS NOT NULL
