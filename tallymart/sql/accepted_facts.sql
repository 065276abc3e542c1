-- The accepted orders with the ids that a full build gives them.
SELECT *, strftime(order_date, '%Y%m%d')::BIGINT AS date_id,
       dense_rank() OVER (ORDER BY region) AS region_id,
       dense_rank() OVER (ORDER BY channel) AS channel_id,
       dense_rank() OVER (ORDER BY customer_segment) AS segment_id,
       dense_rank() OVER (ORDER BY category, product_name) AS product_id,
       dense_rank() OVER (ORDER BY category) AS category_id
FROM accepted_orders
