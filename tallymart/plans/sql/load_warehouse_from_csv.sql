WITH loaded AS (
  FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no, line_text) FROM export_records WHERE reason IS NULL)
  QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), counts AS (
  SELECT count(*) AS fact_sales, count(DISTINCT order_date) AS dim_date, count(DISTINCT region) AS dim_region,
         count(DISTINCT channel) AS dim_channel, count(DISTINCT customer_segment) AS dim_customer_segment,
         count(DISTINCT category) AS dim_category, count(DISTINCT (category, product_name)) AS dim_product,
         (SELECT count(reason) FROM export_records) AS invalid,
         (SELECT count(*) FROM export_records WHERE reason IS NULL) - count(*) AS repeated
  FROM loaded
)
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count)
