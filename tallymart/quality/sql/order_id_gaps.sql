SELECT order_id + 1 AS gap_start, lead(order_id) OVER (ORDER BY order_id) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_ids
FROM fact_sales
QUALIFY gap_end >= gap_start
