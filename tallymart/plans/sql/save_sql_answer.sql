SELECT product_id, year, month, nullif(product_name, '') AS product_name,
       nullif(category_name, '') AS category, count(*) AS orders, sum(units_sold)::BIGINT AS units_sold,
       sum(net_revenue) AS revenue, sum(profit) AS profit,
       rounded_ratio(100 * sum(profit), sum(net_revenue)) AS margin_pct
FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
WHERE units_sold > 0
GROUP BY 1, 2, 3, 4, 5
