SELECT slice_id, order_id, order_date, year, month, region, channel, customer_segment, category,
       product_name, units_sold, unit_price, discount_pct, net_revenue, profit
FROM selected_orders
