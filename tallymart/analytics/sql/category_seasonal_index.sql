WITH days AS (
  SELECT category, order_date, sum(net_revenue) AS revenue, avg(revenue) OVER (PARTITION BY category) AS usual
  FROM category_facts GROUP BY 1, 2
)
SELECT category, cycle, position::INT AS position, count(*) AS days,
       rounded_ratio(sum(revenue), count(*)) AS avg_daily_revenue,
       avg(revenue) / nullif(any_value(usual), 0) AS seasonal_index
FROM (
  SELECT *, unnest(['month', 'weekday']) AS cycle, unnest([month(order_date), isodow(order_date)]) AS position
  FROM days
)
GROUP BY 1, 2, 3
