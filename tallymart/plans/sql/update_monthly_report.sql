WITH entries AS (
  SELECT month_start AS month, net_revenue, profit, true AS was,
         order_id NOT IN (SELECT order_id FROM accepted_orders) AS stays
  FROM dated_facts
  UNION ALL
  SELECT date_trunc('month', order_date)::DATE, net_revenue, profit, false, true FROM accepted_orders
)
SELECT month, count(*) FILTER (was) AS orders_before,
       coalesce(sum(net_revenue) FILTER (was), 0) AS revenue_before, count(*) FILTER (stays) AS orders,
       coalesce(sum(net_revenue) FILTER (stays), 0) AS net_revenue,
       coalesce(sum(profit) FILTER (stays), 0) AS profit, bool_or(was <> stays) AS touched
FROM entries
GROUP BY month
