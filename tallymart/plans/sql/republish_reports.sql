WITH stored AS (
  SELECT order_id, date_id, region_name AS region, category_name AS category, net_revenue
  FROM fact_sales
  LEFT JOIN dim_region USING (region_id)
  LEFT JOIN dim_product USING (product_id)
  LEFT JOIN dim_category USING (category_id)
), merged AS (
  FROM stored ANTI JOIN accepted_orders USING (order_id)
  UNION ALL
  SELECT order_id, date_id, region, category, net_revenue
  FROM accepted_orders JOIN merged_dates USING (order_date)
), sales AS (
  SELECT 1 AS edition, * FROM stored LEFT JOIN dim_date USING (date_id)
  UNION ALL BY NAME
  SELECT 2 AS edition, * FROM merged LEFT JOIN merged_dates USING (date_id)
), months AS (
  SELECT edition, printf('%04d-%02d %s', year, month, month_name) AS label,
         sum(net_revenue) AS revenue, (sum(net_revenue) * 100)::HUGEINT AS x
  FROM sales WHERE year IS NOT NULL GROUP BY 1, 2
), figures AS (
  SELECT 'kpi_summary' AS report, edition, 'all' AS label, sum(net_revenue) AS revenue
  FROM (VALUES (1), (2)) editions(edition) LEFT JOIN sales USING (edition) GROUP BY edition
  UNION ALL
  SELECT 'monthly_performance', edition, label, revenue FROM months
  UNION ALL
  SELECT 'region_performance', edition, region, sum(net_revenue) FROM sales WHERE region IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'category_performance', edition, category, sum(net_revenue) FROM sales WHERE category IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'seasonality_profile', edition, printf('%02d %s', month, month_name),
         rounded_ratio(sum(net_revenue), count(DISTINCT date_id))
  FROM sales WHERE month IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'monthly_outliers', edition, label, revenue
  FROM (
    SELECT *, count(*) OVER w * x - sum(x) OVER w AS d,
           count(*) OVER w * sum(x * x) OVER w - sum(x) OVER w * sum(x) OVER w AS v
    FROM months WINDOW w AS (PARTITION BY edition)
  )
  WHERE v > 0 AND d * d >= 4 * v
)
SELECT report, label, report || '.csv' AS path,
       max(revenue) FILTER (edition = 1) AS revenue_before,
       max(revenue) FILTER (edition = 2) AS revenue_after,
       CASE WHEN min(edition) = 2 THEN 'added' WHEN max(edition) = 1 THEN 'removed'
            WHEN revenue_before IS DISTINCT FROM revenue_after THEN 'changed' ELSE 'same' END AS change
FROM figures GROUP BY report, label
