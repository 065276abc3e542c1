SELECT 'kpi' AS statement, 'all' AS label, sum(net_revenue) AS revenue, sum(profit) AS profit,
       count(*) AS orders, rounded_ratio(sum(net_revenue), count(*)) AS avg_order_value,
       rounded_ratio(100 * sum(profit), sum(net_revenue)) AS margin_pct, NULL::BIGINT AS units_sold
FROM fact_sales
UNION ALL
SELECT 'monthly_trend', printf('%04d-%02d %s', year, month, month_name), net_revenue, profit, orders,
       NULL, NULL, NULL
FROM scored_months
UNION ALL
SELECT 'region', region_name, sum(net_revenue), sum(profit), NULL, NULL,
       rounded_ratio(100 * sum(profit), sum(net_revenue)), NULL
FROM fact_sales JOIN dim_region USING (region_id) GROUP BY 2
UNION ALL
SELECT 'category', category_name, sum(net_revenue), sum(profit), NULL, NULL, NULL, sum(units_sold)::BIGINT
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id) GROUP BY 2
