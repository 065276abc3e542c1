SELECT channel_name AS channel, segment_name AS customer_segment, floor(discount_pct * 20) * 0.05 AS band_start,
       count(*) AS orders, sum(units_sold)::BIGINT AS units_sold, sum(net_revenue) AS net_revenue,
       sum(profit) AS profit, sum(gross_revenue) - sum(net_revenue) AS discount_given,
       rounded_ratio(100 * sum(profit), sum(net_revenue)) AS margin_pct
FROM fact_sales JOIN dim_channel USING (channel_id) JOIN dim_customer_segment USING (segment_id)
GROUP BY 1, 2, 3
