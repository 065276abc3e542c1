WITH versions AS (
  SELECT *, date_trunc('month', order_date)::DATE AS month FROM feed_messages WHERE COLUMNS(*) IS NOT NULL
), judged AS (
  SELECT month, net_revenue,
         received_at < month + INTERVAL 1 MONTH AND NOT EXISTS (
           FROM versions later
           WHERE later.order_id = v.order_id AND later.feed_seq > v.feed_seq
             AND later.received_at < v.month + INTERVAL 1 MONTH
         ) AS at_close,
         feed_seq = max(feed_seq) OVER (PARTITION BY order_id) AS is_final
  FROM versions v
)
SELECT month, count(*) FILTER (at_close) AS orders_at_close,
       coalesce(sum(net_revenue) FILTER (at_close), 0) AS revenue_at_close,
       count(*) FILTER (is_final) AS final_orders,
       coalesce(sum(net_revenue) FILTER (is_final), 0) AS final_revenue,
       final_revenue - revenue_at_close AS restatement
FROM judged
WHERE at_close OR is_final
GROUP BY month
