SELECT month, month_name, rounded_ratio(sum(net_revenue), count(DISTINCT date_id)) AS avg_daily_revenue,
       row_number() OVER (ORDER BY month, month_name)::INT AS sort_order
FROM dated_facts
GROUP BY month, month_name
