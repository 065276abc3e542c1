SELECT (received_at::DATE - days_back::INT)::TIMESTAMP AS window_start,
       window_start + INTERVAL 7 DAY AS window_end, category, count(*) AS messages, sum(net_revenue) AS revenue
FROM feed_messages, range(7) week(days_back)
WHERE category IS NOT NULL AND net_revenue IS NOT NULL
GROUP BY 1, 3
