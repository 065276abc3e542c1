WITH bounds AS (
  SELECT min(order_date) AS start_date, max(order_date) AS end_date FROM accepted_orders
), entries AS (
  SELECT unnest(['kpi', 'trend', 'region', 'category']) AS panel,
         unnest(['all', strftime(order_date, '%Y-%m'), region, category]) AS label,
         1 AS orders, net_revenue, profit, units_sold
  FROM accepted_orders
  UNION ALL
  SELECT 'trend', strftime(unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)), '%Y-%m'), 0, 0, 0, 0
  FROM bounds
  UNION ALL
  (SELECT 'preview', order_id::VARCHAR, 1, net_revenue, profit, units_sold FROM accepted_orders ORDER BY order_id LIMIT 200)
), totals AS (
  SELECT panel, label, sum(orders)::BIGINT AS orders, sum(net_revenue) AS revenue,
         sum(profit) AS profit, sum(units_sold)::BIGINT AS units_sold
  FROM entries GROUP BY 1, 2
), spread AS (
  SELECT * EXCLUDE (x), count(*) OVER () * x - sum(x) OVER () AS d,
         count(*) OVER () * sum(x * x) OVER () - sum(x) OVER () * sum(x) OVER () AS v
  FROM (SELECT *, (revenue * 100)::HUGEINT AS x FROM totals WHERE panel = 'trend')
)
FROM (
  FROM totals
  UNION ALL SELECT * EXCLUDE (d, v) REPLACE ('outlier' AS panel) FROM spread WHERE v > 0 AND d * d >= 4 * v
), bounds
