SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY value)::INT AS sort_order
FROM (
  SELECT filter_name, value
  FROM wide_orders UNPIVOT (value FOR filter_name IN (region, channel, category, customer_segment))
  UNION SELECT 'min_date', min(order_date)::TEXT FROM wide_orders
  UNION SELECT 'max_date', max(order_date)::TEXT FROM wide_orders
)
WHERE value IS NOT NULL
