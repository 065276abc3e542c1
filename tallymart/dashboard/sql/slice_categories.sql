SELECT slice_id, category, sum(net_revenue) AS revenue, sum(units_sold)::BIGINT AS units_sold,
       row_number() OVER (PARTITION BY slice_id ORDER BY revenue DESC, category)::INT AS sort_order
FROM selected_orders
GROUP BY slice_id, category
