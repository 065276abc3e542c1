SELECT row_number() OVER (ORDER BY category, product_name) AS product_id, product_name, category_id
FROM (
  SELECT DISTINCT category, product_name, dense_rank() OVER (ORDER BY category) AS category_id
  FROM sales_transactions WHERE category IS NOT NULL
)
WHERE product_name IS NOT NULL
