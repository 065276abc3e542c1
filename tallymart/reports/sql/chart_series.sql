WITH trend AS (
  SELECT month_start::TEXT AS x, coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit
  FROM (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM wide_orders
  ) LEFT JOIN wide_orders USING (month_start)
  GROUP BY 1
)
SELECT 'report_trend' AS chart, 'value' AS series, month_start::TEXT AS x, sum(net_revenue) AS y
FROM dated_facts GROUP BY 3
UNION ALL
SELECT 'report_region_margin', 'value', region_name, rounded_ratio(100 * sum(profit), sum(net_revenue))
FROM fact_sales JOIN dim_region USING (region_id) GROUP BY 3
UNION ALL
SELECT 'report_category', 'value', category_name, sum(net_revenue)
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id) GROUP BY 3
UNION ALL
SELECT 'report_seasonality', 'value', month_name, rounded_ratio(sum(net_revenue), count(DISTINCT date_id))
FROM dated_facts GROUP BY 3
UNION ALL SELECT 'dashboard_region', 'value', region, sum(net_revenue) FROM wide_orders GROUP BY 3
UNION ALL SELECT 'dashboard_category', 'value', category, sum(net_revenue) FROM wide_orders GROUP BY 3
UNION ALL SELECT 'dashboard_trend', 'Net Revenue', x, revenue FROM trend
UNION ALL SELECT 'dashboard_trend', 'Profit', x, profit FROM trend
