-- The true counts that approx_frequent_products estimates.
SELECT category, product_name, count(*) AS row_count
FROM sales_transactions
WHERE category IS NOT NULL AND product_name IS NOT NULL
GROUP BY category, product_name
