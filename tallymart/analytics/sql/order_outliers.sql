WITH peers AS (
  SELECT product_id, segment_id, list_sort(list(net_revenue)) AS sorted, count(*) AS n
  FROM fact_sales GROUP BY 1, 2 HAVING n >= 20
), quartiles AS (
  SELECT product_id, segment_id, sorted[(n + 3) // 4] AS q1, sorted[(3 * n + 3) // 4] AS q3,
         3 * (q3::DECIMAL(28, 2) - q1) AS reach
  FROM peers
)
SELECT order_id, product_id, segment_id, net_revenue, q1, q3, if(net_revenue > q3, 'high', 'low') AS side
FROM fact_sales JOIN quartiles USING (product_id, segment_id)
WHERE net_revenue NOT BETWEEN q1 - reach AND q3 + reach
