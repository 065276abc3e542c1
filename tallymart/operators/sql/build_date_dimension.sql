SELECT DISTINCT strftime(order_date, '%Y%m%d')::BIGINT AS date_id, order_date,
       year(order_date)::INT AS year, month(order_date)::INT AS month,
       strftime(order_date, '%b') AS month_name, 'Q' || quarter(order_date) AS quarter
FROM sales_transactions
WHERE order_date IS NOT NULL
