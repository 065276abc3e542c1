-- Each saved selection's totals in every month from its first order to its last.
WITH spanned AS (
  SELECT slice_id,
         unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM selected_orders GROUP BY slice_id
)
SELECT slice_id, month_start AS order_date, coalesce(sum(net_revenue), 0) AS net_revenue,
       coalesce(sum(profit), 0) AS profit, count(order_id) AS orders
FROM spanned LEFT JOIN selected_orders USING (slice_id, month_start)
GROUP BY 1, 2
