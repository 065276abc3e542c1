SELECT 'kpi_summary' AS report, 1::BIGINT AS row_count, coalesce(sum(net_revenue), 0) AS revenue_sum
FROM fact_sales
UNION ALL
SELECT 'monthly_performance', count(*), coalesce(sum(net_revenue), 0) FROM scored_months
UNION ALL
SELECT 'region_performance', count(DISTINCT region_name), coalesce(sum(net_revenue), 0)
FROM fact_sales JOIN dim_region USING (region_id)
UNION ALL
SELECT 'category_performance', count(DISTINCT category_name), coalesce(sum(net_revenue), 0)
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
UNION ALL
SELECT 'seasonality_profile', count(*), coalesce(sum(average), 0)
FROM (
  SELECT rounded_ratio(sum(net_revenue), count(DISTINCT date_id)) AS average
  FROM dated_facts GROUP BY month, month_name
)
UNION ALL
SELECT 'monthly_outliers', count(*), coalesce(sum(net_revenue), 0) FROM scored_months WHERE is_outlier
