SELECT slice_id, order_id, order_date, net_revenue
FROM wide_orders JOIN saved_slices
  ON coalesce(start_date, end_date) IS NULL OR order_date BETWEEN start_date AND end_date
