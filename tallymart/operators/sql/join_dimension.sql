SELECT order_id, order_date, year, month, month_name, quarter, region_name AS region, net_revenue, profit
FROM dated_facts JOIN dim_region USING (region_id)
