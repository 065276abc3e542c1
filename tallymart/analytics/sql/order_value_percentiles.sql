SELECT region, channel, n AS orders, sorted[1] AS min_value, sorted[(25 * n + 99) // 100] AS p25,
       sorted[(50 * n + 99) // 100] AS p50, sorted[(75 * n + 99) // 100] AS p75,
       sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99, sorted[n] AS max_value
FROM (
  SELECT region_name AS region, channel_name AS channel, count(*) AS n, list_sort(list(net_revenue)) AS sorted
  FROM fact_sales JOIN dim_region USING (region_id) JOIN dim_channel USING (channel_id)
  GROUP BY 1, 2
)
