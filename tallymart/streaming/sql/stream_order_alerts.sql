WITH baselines AS (
  SELECT product_id, count(*) AS n, sum(x) AS total, n * sum(x * x) - total * total AS v,
         avg(net_revenue) AS baseline_mean, stddev_pop(net_revenue) AS deviation
  FROM (SELECT *, (net_revenue::DECIMAL(28, 2) * 100)::HUGEINT AS x FROM fact_sales)
  GROUP BY 1 HAVING n >= 20 AND v > 0
), scored AS (
  SELECT *, n * (net_revenue::DECIMAL(28, 2) * 100)::HUGEINT - total AS d
  FROM feed_messages
  JOIN dim_category ON category_name = category
  JOIN dim_product USING (category_id, product_name)
  JOIN baselines USING (product_id)
)
SELECT feed_seq, order_id, product_id, net_revenue, baseline_mean,
       (net_revenue - baseline_mean) / deviation AS z_score
FROM scored
WHERE d * d >= 9 * v
