WITH sold AS (
  SELECT category, product_id, year(order_date)::INT AS year, sum(units_sold)::BIGINT AS u, sum(net_revenue) AS r
  FROM category_facts WHERE units_sold > 0 GROUP BY 1, 2, 3
), earlier AS (SELECT category, product_id, year + 1 AS year, u AS u0, r AS r0 FROM sold)
SELECT category, year, sum(r0) AS prior_revenue, sum(r) AS revenue,
       coalesce(sum((u - u0) * (r0 / u0)), 0) AS volume_effect,
       coalesce(sum(r - u * (r0 / u0)), 0) AS price_effect,
       coalesce(sum(r) FILTER (u0 IS NULL), 0) AS new_products,
       coalesce(sum(-r0) FILTER (u IS NULL), 0) AS dropped_products
FROM sold FULL JOIN earlier USING (category, product_id, year)
GROUP BY category, year
HAVING count(u) > 0 AND count(u0) > 0
