-- The facts that match the calendar.
SELECT *, date_trunc('month', order_date)::DATE AS month_start
FROM fact_sales JOIN dim_date USING (date_id)
