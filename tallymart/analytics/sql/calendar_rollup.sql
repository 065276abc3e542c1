SELECT level, period, count(*) AS orders, count(DISTINCT product_id) AS products,
       sum(net_revenue) AS net_revenue, sum(profit) AS profit,
       rounded_ratio(100 * sum(profit), sum(net_revenue)) AS margin_pct
FROM (
  SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS level,
         unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y-Q') || quarter(order_date),
                 strftime(order_date, '%Y'), 'all']) AS period
  FROM dated_facts
)
GROUP BY level, period
