WITH ranked AS (
  SELECT *, row_number() OVER w AS sort_order, sum(revenue) OVER w AS cumulative_revenue,
         sum(greatest(revenue, 0)) OVER () AS whole
  FROM (SELECT product_id, sum(net_revenue) AS revenue FROM fact_sales GROUP BY 1)
  WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (whole),
       CASE WHEN revenue > 0 AND cumulative_revenue - revenue < 0.80 * whole THEN 'A'
            WHEN revenue > 0 AND cumulative_revenue - revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
