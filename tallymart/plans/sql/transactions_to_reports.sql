WITH totals AS (
  SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
         strftime(order_date, '%b') AS month_name, sum(net_revenue) AS net_revenue, sum(profit) AS profit,
         rounded_ratio(100 * sum(profit), sum(net_revenue)) AS margin_pct, count(*) AS orders,
         (sum(net_revenue) * 100)::HUGEINT AS x
  FROM accepted_orders GROUP BY 1, 2, 3
), spread AS (
  SELECT *, count(*) OVER () * x - sum(x) OVER () AS d,
         count(*) OVER () * sum(x * x) OVER () - sum(x) OVER () * sum(x) OVER () AS v
  FROM totals
)
SELECT * EXCLUDE (x, d, v), v > 0 AND d * d >= 4 * v AS is_outlier FROM spread
