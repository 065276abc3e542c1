SELECT order_id, count(*) AS row_count, count(DISTINCT feed_seq) AS messages,
       count(DISTINCT (order_date, region, channel, customer_segment, category, product_name, units_sold,
                       unit_price, discount_pct, gross_revenue, net_revenue, cost, profit)) AS versions,
       versions > 1 AS conflicting
FROM sales_transactions
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
