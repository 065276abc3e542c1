WITH spanned AS (
  SELECT product_id,
         unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM dated_facts GROUP BY product_id
), series AS (
  SELECT product_id, month_start AS month, coalesce(sum(net_revenue), 0) AS net_revenue,
         (coalesce(sum(net_revenue), 0) * 100)::HUGEINT AS x
  FROM spanned LEFT JOIN dated_facts USING (product_id, month_start) GROUP BY 1, 2
), spread AS (
  SELECT *, count(*) OVER w AS n, n * x - sum(x) OVER w AS d,
         n * sum(x * x) OVER w - sum(x) OVER w * sum(x) OVER w AS v
  FROM series WINDOW w AS (PARTITION BY product_id)
)
SELECT product_id, month, net_revenue, n::INT AS months, d / sqrt(v) AS z_score
FROM spread
WHERE v > 0 AND d * d >= 4 * v
