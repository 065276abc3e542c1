SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY member_name) AS member_id, member_name
FROM (
  SELECT DISTINCT dimension, member_name
  FROM sales_transactions UNPIVOT (member_name FOR dimension IN (region, channel, customer_segment, category))
)
