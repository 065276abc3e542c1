SELECT slice_id, day, (day - start_date + 1)::INT AS day_number
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM saved_slices)
