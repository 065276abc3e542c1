-- The rows of each warehouse table.
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_customer_segment', count(*) FROM dim_customer_segment
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
