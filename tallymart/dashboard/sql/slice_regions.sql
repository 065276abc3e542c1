SELECT slice_id, region, sum(net_revenue) AS revenue, sum(profit) AS profit,
       row_number() OVER (PARTITION BY slice_id ORDER BY revenue DESC, region)::INT AS sort_order
FROM selected_orders
GROUP BY slice_id, region
