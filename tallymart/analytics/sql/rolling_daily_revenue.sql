WITH days AS (SELECT product_id, order_date, sum(net_revenue) AS revenue FROM dated_facts GROUP BY 1, 2)
SELECT d.*, sum(e.revenue) FILTER (d.order_date - e.order_date < 7) AS revenue_7d,
       sum(e.revenue) AS revenue_28d, count(*)::INT AS selling_days_28d
FROM days d JOIN days e ON e.product_id = d.product_id AND d.order_date - e.order_date BETWEEN 0 AND 27
GROUP BY ALL
