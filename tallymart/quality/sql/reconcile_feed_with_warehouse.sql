WITH compared AS (
  SELECT a.order_id, f.order_id IS NULL AS is_new,
         a.net_revenue::DECIMAL(28, 2) - coalesce(f.net_revenue, 0) AS revenue_change,
         concat_ws(',',
           if(a.order_date = d.order_date, NULL, 'order_date'),
           if(a.region = region_name, NULL, 'region'),
           if(a.channel = channel_name, NULL, 'channel'),
           if(a.customer_segment = segment_name, NULL, 'customer_segment'),
           if(a.category = category_name, NULL, 'category'),
           if(a.product_name = p.product_name, NULL, 'product_name'),
           if(a.units_sold = f.units_sold, NULL, 'units_sold'),
           if(a.unit_price = f.unit_price, NULL, 'unit_price'),
           if(a.discount_pct = f.discount_pct, NULL, 'discount_pct'),
           if(a.gross_revenue = f.gross_revenue, NULL, 'gross_revenue'),
           if(a.net_revenue = f.net_revenue, NULL, 'net_revenue'),
           if(a.cost = f.cost, NULL, 'cost'),
           if(a.profit = f.profit, NULL, 'profit')) AS differing
  FROM accepted_orders a
  LEFT JOIN fact_sales f ON f.order_id = a.order_id
  LEFT JOIN dim_date d USING (date_id)
  LEFT JOIN dim_region USING (region_id)
  LEFT JOIN dim_channel USING (channel_id)
  LEFT JOIN dim_customer_segment USING (segment_id)
  LEFT JOIN dim_product p USING (product_id)
  LEFT JOIN dim_category USING (category_id)
)
SELECT order_id, CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status = 'changed' THEN differing END AS changed_columns, revenue_change
FROM compared
