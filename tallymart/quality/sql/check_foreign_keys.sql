WITH children AS (
  SELECT key_column, id
  FROM fact_sales UNPIVOT (id FOR key_column IN (date_id, region_id, channel_id, segment_id, product_id))
  UNION ALL SELECT 'category_id', category_id FROM dim_product
), parents(key_column, id) AS (
  SELECT 'date_id', date_id FROM dim_date
  UNION ALL SELECT 'region_id', region_id FROM dim_region
  UNION ALL SELECT 'channel_id', channel_id FROM dim_channel
  UNION ALL SELECT 'segment_id', segment_id FROM dim_customer_segment
  UNION ALL SELECT 'product_id', product_id FROM dim_product
  UNION ALL SELECT 'category_id', category_id FROM dim_category
), keys(child_table, key_column, parent_table) AS (
  VALUES ('fact_sales', 'date_id', 'dim_date'), ('fact_sales', 'region_id', 'dim_region'),
         ('fact_sales', 'channel_id', 'dim_channel'), ('fact_sales', 'segment_id', 'dim_customer_segment'),
         ('fact_sales', 'product_id', 'dim_product'), ('dim_product', 'category_id', 'dim_category')
)
SELECT k.*, count(c.id) AS child_rows, count(c.id) FILTER (p.id IS NULL) AS orphan_rows,
       count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_keys
FROM keys k
LEFT JOIN children c ON c.key_column = k.key_column
LEFT JOIN parents p ON p.key_column = c.key_column AND p.id = c.id
GROUP BY ALL
