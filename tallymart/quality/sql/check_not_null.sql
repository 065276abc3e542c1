SELECT column_name, total_rows - filled AS null_rows, total_rows, filled = total_rows AS passed
FROM (
  UNPIVOT (
    SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (feed_seq, received_at))) FROM sales_transactions
  )
  ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled
)
