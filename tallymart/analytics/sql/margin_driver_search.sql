WITH candidates AS (
  SELECT region, channel, category, customer_segment, count(*) AS orders, sum(net_revenue) AS revenue,
         sum(profit) AS profit
  FROM wide_orders GROUP BY CUBE (region, channel, category, customer_segment)
), short AS (
  SELECT c.*, rounded_ratio(100 * (revenue * all_profit - profit * all_revenue), 100 * all_revenue) AS shortfall
  FROM candidates c, (SELECT sum(net_revenue) AS all_revenue, sum(profit) AS all_profit FROM wide_orders)
)
SELECT row_number() OVER (
         ORDER BY shortfall DESC, region NULLS FIRST, channel NULLS FIRST, category NULLS FIRST,
                  customer_segment NULLS FIRST
       )::INT AS sort_order, *
FROM short
WHERE shortfall > 0
QUALIFY sort_order <= 20
