WITH months AS (
  SELECT month_start, (sum(net_revenue) * 100)::HUGEINT AS x FROM wide_orders GROUP BY 1
), spread AS (
  SELECT *, count(*) OVER () AS n, n * x - sum(x) OVER () AS d,
         n * sum(x * x) OVER () - sum(x) OVER () * sum(x) OVER () AS v
  FROM months
), pairs AS (
  SELECT s.month_start AS month, region, category, n, d,
         coalesce(sum(net_revenue) FILTER (o.month_start = s.month_start), 0) AS revenue,
         n * revenue - sum(net_revenue) AS apart
  FROM spread s, wide_orders o
  WHERE v > 0 AND d * d >= 4 * v
  GROUP BY 1, 2, 3, 4, 5
)
SELECT month, region, category, revenue, apart / n AS deviation, apart * 100 / d AS share,
       row_number() OVER (PARTITION BY month ORDER BY apart * sign(d) DESC, region, category)::INT AS sort_order
FROM pairs
QUALIFY sort_order <= 5
