SELECT feed_seq, order_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_id, region_id, channel_id,
       segment_id, list_count([date_id, region_id, channel_id, segment_id]) = 4 AS resolved
FROM sales_transactions
LEFT JOIN dim_region ON region_name = region
LEFT JOIN dim_channel ON channel_name = channel
LEFT JOIN dim_customer_segment ON segment_name = customer_segment
