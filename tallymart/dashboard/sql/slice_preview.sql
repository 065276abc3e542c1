SELECT slice_id, order_id, order_date, region, channel, customer_segment, category, product_name,
       units_sold, net_revenue, profit,
       row_number() OVER (PARTITION BY slice_id ORDER BY order_id)::INT AS sort_order
FROM selected_orders
QUALIFY sort_order <= 200
