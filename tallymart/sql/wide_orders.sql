-- The facts that match all six dimensions.
SELECT *, region_name AS region, channel_name AS channel, segment_name AS customer_segment,
       category_name AS category, date_trunc('month', order_date)::DATE AS month_start
FROM fact_sales
JOIN dim_product USING (product_id)
JOIN dim_category USING (category_id)
JOIN dim_date USING (date_id)
JOIN dim_region USING (region_id)
JOIN dim_channel USING (channel_id)
JOIN dim_customer_segment USING (segment_id)
