-- The calendar with the dates of the accepted orders added. A taken yyyyMMdd id gives way to a spare.
WITH unknown AS (
  SELECT order_date, usual, usual IN (SELECT date_id FROM dim_date) AS taken
  FROM (SELECT DISTINCT order_date, strftime(order_date, '%Y%m%d')::BIGINT AS usual FROM accepted_orders)
  ANTI JOIN dim_date USING (order_date)
), in_use AS (
  SELECT date_id FROM dim_date UNION SELECT date_id FROM fact_sales UNION SELECT usual FROM unknown
)
SELECT date_id, order_date, year, month, month_name FROM dim_date
UNION ALL
SELECT if(taken, (SELECT max(date_id) FROM in_use) + row_number() OVER (PARTITION BY taken ORDER BY order_date), usual),
       order_date, year(order_date), month(order_date), strftime(order_date, '%b')
FROM unknown
