SELECT date_id, sum(net_revenue) AS daily_revenue FROM fact_sales GROUP BY date_id
