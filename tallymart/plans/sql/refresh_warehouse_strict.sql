WITH faults AS (
  SELECT (SELECT count(*) FROM sales_transactions)
           - (SELECT count(*) FROM sales_transactions WHERE COLUMNS(*) IS NOT NULL) AS null_rows,
         (SELECT count(*) FROM (SELECT order_id FROM sales_transactions GROUP BY 1 HAVING count(order_id) > 1))
           AS repeated_ids
), counts AS (
  SELECT count(*) AS fact_sales, count(DISTINCT order_date) AS dim_date, count(DISTINCT region) AS dim_region,
         count(DISTINCT channel) AS dim_channel, count(DISTINCT customer_segment) AS dim_customer_segment,
         count(DISTINCT category) AS dim_category, count(DISTINCT (category, product_name)) AS dim_product
  FROM accepted_orders
), loaded AS (UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count)
SELECT 1 AS attempt, table_name, row_count, 'refused' AS status, null_rows, repeated_ids
FROM warehouse_counts, faults WHERE null_rows + repeated_ids > 0
UNION ALL SELECT 1, table_name, row_count, 'loaded', 0, 0 FROM loaded, faults WHERE null_rows + repeated_ids = 0
UNION ALL SELECT 2, table_name, row_count, 'loaded', 0, 0 FROM loaded
