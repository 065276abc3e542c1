SELECT 'sales_transactions' AS table_name, count(*) AS row_count FROM sales_transactions
UNION ALL FROM warehouse_counts
