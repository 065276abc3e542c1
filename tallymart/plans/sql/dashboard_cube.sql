SELECT month_start AS month, region, channel, category, customer_segment, count(*) AS orders,
       sum(units_sold)::BIGINT AS units_sold, sum(net_revenue) AS net_revenue, sum(profit) AS profit
FROM wide_orders
GROUP BY month_start, CUBE (region, channel, category, customer_segment)
