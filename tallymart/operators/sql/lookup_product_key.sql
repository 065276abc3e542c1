SELECT feed_seq, order_id, c.category_id, product_id
FROM sales_transactions t
LEFT JOIN dim_category c ON category_name = category
LEFT JOIN dim_product p ON p.category_id = c.category_id AND p.product_name = t.product_name
