SELECT slice_id, order_id, region, channel, category, customer_segment, net_revenue
FROM wide_orders JOIN saved_slices
  ON (regions IS NULL OR list_contains(regions, region))
 AND (channels IS NULL OR list_contains(channels, channel))
 AND (categories IS NULL OR list_contains(categories, category))
 AND (segments IS NULL OR list_contains(segments, customer_segment))
