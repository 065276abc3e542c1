SELECT slice_id, sum(net_revenue) AS total_revenue, sum(profit) AS total_profit, count(*) AS total_orders,
       total_revenue / total_orders AS avg_order_value,
       coalesce(100 * total_profit / nullif(total_revenue, 0), 0) AS margin_pct
FROM accepted_orders JOIN saved_slices
  ON (coalesce(start_date, end_date) IS NULL OR order_date BETWEEN start_date AND end_date)
 AND (regions IS NULL OR list_contains(regions, region))
 AND (channels IS NULL OR list_contains(channels, channel))
 AND (categories IS NULL OR list_contains(categories, category))
 AND (segments IS NULL OR list_contains(segments, customer_segment))
GROUP BY slice_id
