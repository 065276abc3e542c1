WITH spread AS (
  SELECT *, count(*) OVER w * x - sum(x) OVER w AS d,
         count(*) OVER w * sum(x * x) OVER w - sum(x) OVER w * sum(x) OVER w AS v
  FROM (SELECT *, (net_revenue * 100)::HUGEINT AS x FROM selected_months)
  WINDOW w AS (PARTITION BY slice_id)
)
SELECT slice_id, strftime(order_date, '%Y-%m') AS month, net_revenue, d / sqrt(v) AS z_score,
       row_number() OVER (PARTITION BY slice_id ORDER BY d DESC, order_date)::INT AS sort_order
FROM spread
WHERE v > 0 AND d * d >= 4 * v
