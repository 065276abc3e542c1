SELECT region_name AS region, sum(net_revenue) AS revenue, sum(profit) AS profit,
       rounded_ratio(100 * sum(profit), revenue) AS margin_pct,
       row_number() OVER (ORDER BY revenue DESC, region_name)::INT AS sort_order
FROM fact_sales JOIN dim_region USING (region_id)
GROUP BY region_name
