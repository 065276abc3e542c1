SELECT product_id, product_name, category_name AS category, count(*) AS orders, sum(profit) AS total_profit,
       count(*) FILTER (profit < 0) AS loss_orders, sum(profit) FILTER (profit < 0) AS loss_amount,
       count(*) FILTER (profit < 0 AND gross_revenue >= cost) AS discount_losses
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
WHERE units_sold > 0
GROUP BY 1, 2, 3
HAVING loss_orders > 0
