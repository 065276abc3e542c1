WITH highest AS (
  SELECT coalesce(max(COLUMNS('(region|channel|segment|product)_id')), 0)
  FROM (
    FROM fact_sales UNION ALL BY NAME FROM dim_region UNION ALL BY NAME FROM dim_channel
    UNION ALL BY NAME FROM dim_customer_segment UNION ALL BY NAME FROM dim_product
  )
), incoming AS (
  SELECT order_id, date_id,
         coalesce(r.region_id, h.region_id
           + dense_rank() OVER (PARTITION BY r.region_id ORDER BY region)) AS region_id,
         coalesce(c.channel_id, h.channel_id
           + dense_rank() OVER (PARTITION BY c.channel_id ORDER BY channel)) AS channel_id,
         coalesce(s.segment_id, h.segment_id
           + dense_rank() OVER (PARTITION BY s.segment_id ORDER BY customer_segment)) AS segment_id,
         coalesce(p.product_id, h.product_id
           + dense_rank() OVER (PARTITION BY p.product_id ORDER BY category, a.product_name)) AS product_id,
         units_sold, unit_price, discount_pct, gross_revenue, net_revenue, cost, profit
  FROM highest h, accepted_orders a
  JOIN merged_dates USING (order_date)
  LEFT JOIN dim_region r ON region_name = region
  LEFT JOIN dim_channel c ON channel_name = channel
  LEFT JOIN dim_customer_segment s ON segment_name = customer_segment
  LEFT JOIN dim_category k ON category_name = category
  LEFT JOIN dim_product p ON p.category_id = k.category_id AND p.product_name = a.product_name
), changed AS (FROM incoming EXCEPT FROM fact_sales)
SELECT *, if(order_id IN (SELECT order_id FROM fact_sales), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'kept' FROM fact_sales ANTI JOIN changed USING (order_id)
