SELECT slice_id, sum(net_revenue) AS total_revenue, sum(profit) AS total_profit,
       count(DISTINCT order_id) AS total_orders, total_revenue / total_orders AS avg_order_value,
       coalesce(100 * total_profit / nullif(total_revenue, 0), 0) AS margin_pct
FROM selected_orders
GROUP BY slice_id
