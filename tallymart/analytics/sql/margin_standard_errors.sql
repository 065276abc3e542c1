-- The normal approximation that margin_confidence_intervals approaches in large groups.
WITH paid AS (
  SELECT *, sum(profit) OVER pair / sum(net_revenue) OVER pair AS margin
  FROM fact_sales
  JOIN dim_region USING (region_id)
  JOIN dim_product USING (product_id)
  JOIN dim_category USING (category_id)
  WHERE net_revenue > 0
  WINDOW pair AS (PARTITION BY region_id, category_id)
)
SELECT region_name AS region, category_name AS category, count(*) AS orders,
       100 * any_value(margin) AS margin_pct,
       100 * sqrt(sum((profit - margin * net_revenue) ^ 2)) / sum(net_revenue) AS standard_error
FROM paid
GROUP BY region_name, category_name
HAVING orders >= 30
