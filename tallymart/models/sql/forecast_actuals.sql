-- The rows of forecast_daily_revenue, without the forecast itself.
SELECT category, start + step::INT AS day,
       coalesce(sum(net_revenue) FILTER (order_date = start + step::INT), 0) AS actual,
       coalesce(sum(net_revenue) FILTER (start - order_date BETWEEN 1 AND 364), 0) / 364 AS baseline
FROM category_facts, range(91) steps(step), (SELECT max(order_date) - 90 AS start FROM category_facts)
GROUP BY 1, 2
HAVING bool_or(order_date < start)
