SELECT * EXCLUDE (feed_seq, received_at) REPLACE (
  nullif(region, '') AS region, nullif(channel, '') AS channel,
  nullif(customer_segment, '') AS customer_segment, nullif(category, '') AS category,
  nullif(product_name, '') AS product_name)
FROM sales_transactions
