-- The true counts that approx_distinct_counts estimates.
SELECT period, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT (category, product_name)) FILTER (category || product_name IS NOT NULL)
         AS distinct_products
FROM sales_transactions,
     unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) periods(period)
WHERE order_date IS NOT NULL
GROUP BY period
