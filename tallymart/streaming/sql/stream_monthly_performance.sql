SELECT date_trunc('month', order_date)::DATE AS month, region, count(*) AS orders,
       sum(net_revenue) AS net_revenue, sum(profit) AS profit,
       rounded_ratio(100 * sum(profit), sum(net_revenue)) AS margin_pct
FROM accepted_orders
GROUP BY 1, 2
