WITH messages AS (
  SELECT *, (order_date, region, channel, customer_segment, category, product_name, units_sold,
             unit_price, discount_pct, gross_revenue, net_revenue, cost, profit) AS content
  FROM feed_messages WHERE COLUMNS(*) IS NOT NULL
), opening AS (
  FROM messages QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY feed_seq)
)
SELECT order_id, (row_number() OVER versions)::INT AS version_no, * EXCLUDE (order_id, received_at, content),
       received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM opening WINDOW versions AS (PARTITION BY order_id ORDER BY feed_seq)
