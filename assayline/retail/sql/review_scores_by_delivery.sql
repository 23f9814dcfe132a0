-- uses: delivery_order_fact
WITH scores AS (
    SELECT order_id,
           first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_score)
               AS score
    FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND review_score BETWEEN 1 AND 5
    GROUP BY order_id
)
SELECT coalesce(f.delivery_status_bucket, 'unknown') AS delivery_status_bucket,
       count(*) AS order_count,
       count(score) AS reviewed_orders,
       avg(score) AS avg_review_score,
       avg((score <= 2)::INT) AS low_score_rate
FROM delivery_order_fact f
LEFT JOIN scores USING (order_id)
GROUP BY f.delivery_status_bucket
