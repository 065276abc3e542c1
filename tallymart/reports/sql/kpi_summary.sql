SELECT count(*) AS total_orders, sum(net_revenue) AS total_revenue, sum(profit) AS total_profit,
       rounded_ratio(total_revenue, total_orders) AS avg_order_value,
       rounded_ratio(100 * total_profit, total_revenue) AS profit_margin_pct
FROM fact_sales
