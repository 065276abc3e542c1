-- What each product sold in each month, without returns.
SELECT product_id, year, month, product_name, category_name AS category, orders, units_sold,
       revenue, profit, rounded_ratio(100 * profit, revenue) AS margin_pct
FROM (
  SELECT product_id, year, month, count(*) AS orders, sum(units_sold) AS units_sold,
         sum(net_revenue) AS revenue, sum(profit) AS profit
  FROM fact_sales JOIN dim_date USING (date_id)
  WHERE units_sold > 0
  GROUP BY product_id, year, month
)
JOIN dim_product USING (product_id)
JOIN dim_category USING (category_id)
