WITH products AS (
  SELECT year(order_date)::INT AS year, category, product_id, product_name, sum(net_revenue) AS revenue,
         sum(profit) AS profit, sum(units_sold)::BIGINT AS units_sold
  FROM category_facts GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (whole), rounded_ratio(100 * revenue, whole) AS share_pct,
       row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id)::INT AS sort_order
FROM (SELECT *, sum(revenue) OVER (PARTITION BY year, category) AS whole FROM products)
QUALIFY sort_order <= 10
