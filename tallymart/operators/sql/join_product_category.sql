SELECT order_id, product_id, product_name, category_name AS category, units_sold, net_revenue, profit
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
