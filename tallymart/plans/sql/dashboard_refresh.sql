WITH totals AS (
  SELECT slice_id, (sum(net_revenue) * 100)::HUGEINT AS revenue, (sum(profit) * 100)::HUGEINT AS profit,
         count(DISTINCT order_id) AS orders
  FROM selected_orders GROUP BY slice_id
), quotients AS (
  -- Whole dollars of revenue and profit, then hundredths of the average and the margin, half to even.
  SELECT slice_id, orders,
         [sign(q.a) * sign(q.b) * ((2 * abs(q.a) + abs(q.b) - 1 + abs(q.a) // abs(q.b) % 2) // (2 * abs(q.b)))
          FOR q IN [{a: revenue, b: 100}, {a: profit, b: 100}, {a: revenue, b: orders},
                    if(revenue = 0, {a: 0, b: 1}, {a: profit * 10000, b: revenue})]] AS r
  FROM totals
)
SELECT slice_id,
       CASE WHEN (start_date IS NULL) <> (end_date IS NULL) THEN 'incomplete_dates'
            WHEN orders IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       format('${:,}', r[1]::BIGINT) AS revenue_label, format('${:,}', r[2]::BIGINT) AS profit_label,
       format('{:,}', orders) AS orders_label,
       format('${}{:,}.{:02d}', if(r[3] < 0, '-', ''), (abs(r[3]) // 100)::BIGINT, (abs(r[3]) % 100)::INT)
         AS avg_order_label,
       (r[4]::DECIMAL(30, 0) * 0.01)::TEXT || '%' AS margin_label
FROM saved_slices LEFT JOIN quotients USING (slice_id)
