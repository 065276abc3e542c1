-- One row per saved selection and order that it selects.
SELECT slice_id, o.*
FROM wide_orders o JOIN saved_slices
  ON (coalesce(start_date, end_date) IS NULL OR order_date BETWEEN start_date AND end_date)
 AND (regions IS NULL OR list_contains(regions, region))
 AND (channels IS NULL OR list_contains(channels, channel))
 AND (categories IS NULL OR list_contains(categories, category))
 AND (segments IS NULL OR list_contains(segments, customer_segment))
