SELECT category_name AS category, sum(net_revenue) AS revenue, sum(profit) AS profit,
       sum(units_sold)::BIGINT AS units_sold,
       row_number() OVER (ORDER BY revenue DESC, category_name)::INT AS sort_order
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
GROUP BY category_name
