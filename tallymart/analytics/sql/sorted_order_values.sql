-- The values that approx_order_value_quantiles picks from.
SELECT category, month_start AS month, list_sort(list(net_revenue)) AS order_values
FROM category_facts
GROUP BY category, month_start
