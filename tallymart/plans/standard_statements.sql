-- The warehouse's headline questions as Spark SQL, to run as they are or to start one's own from.
-- rounded_ratio(a, b) is a / b to two places, half away from zero, and null when b is 0.

-- How did the business do overall?
SELECT orders, revenue, profit,
       rounded_ratio(revenue, orders) AS avg_order_value,
       rounded_ratio(100 * profit, revenue) AS margin_pct
FROM (SELECT count(*) AS orders, sum(net_revenue) AS revenue, sum(profit) AS profit FROM fact_sales);

-- How did it do month by month?
SELECT year, month, month_name, count(*) AS orders, sum(net_revenue) AS revenue, sum(profit) AS profit
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY year, month;

-- Which regions bring the most, and at what margin?
WITH by_region AS (
  SELECT region_id, sum(net_revenue) AS revenue, sum(profit) AS profit FROM fact_sales GROUP BY ALL
)
SELECT region_name AS region, revenue, profit, rounded_ratio(100 * profit, revenue) AS margin_pct
FROM by_region JOIN dim_region USING (region_id)
ORDER BY revenue DESC, region;

-- Which categories bring the most? Adding up by product first keeps a best-seller out of the join.
WITH by_product AS (
  SELECT product_id, sum(net_revenue) AS revenue, sum(profit) AS profit, sum(units_sold) AS units
  FROM fact_sales
  GROUP BY ALL
)
SELECT category_name AS category,
       sum(revenue)::DECIMAL(28, 2) AS revenue,
       sum(profit)::DECIMAL(28, 2) AS profit,
       sum(units) AS units_sold
FROM by_product JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
GROUP BY ALL
ORDER BY revenue DESC, category;
