WITH incomplete AS (
  FROM sales_transactions EXCEPT FROM sales_transactions WHERE COLUMNS(*) IS NOT NULL
), known AS (
  SELECT category_name AS category, product_name, product_id FROM dim_product JOIN dim_category USING (category_id)
)
SELECT received_at::DATE AS received_date, count(*) AS row_count, count(DISTINCT feed_seq) AS messages,
       count(DISTINCT feed_seq) FILTER (feed_seq IN (SELECT feed_seq FROM incomplete)) AS with_null,
       count(DISTINCT feed_seq) FILTER (received_at::DATE - order_date > 7) AS late,
       count(DISTINCT feed_seq) FILTER (category || product_name IS NOT NULL AND product_id IS NULL)
         AS unknown_product
FROM sales_transactions LEFT JOIN known USING (category, product_name)
GROUP BY 1
