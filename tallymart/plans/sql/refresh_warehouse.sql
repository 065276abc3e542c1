SELECT order_id, date_id, region_id, channel_id, segment_id, product_id, units_sold, unit_price,
       discount_pct, gross_revenue, net_revenue, cost, profit
FROM accepted_facts
