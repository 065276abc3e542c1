WITH sales AS (
  SELECT *, ln(unit_price::DECIMAL(28, 2) * (1 - discount_pct)) AS log_price, ln(units_sold) AS log_units
  FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
  WHERE units_sold > 0 AND unit_price > 0 AND discount_pct < 1
), centred AS (
  SELECT category_name, log_price - avg(log_price) OVER w AS x, log_units - avg(log_units) OVER w AS y,
         log_price > min(log_price) OVER w AS x_varies, log_units > min(log_units) OVER w AS y_varies
  FROM sales WINDOW w AS (PARTITION BY product_id, segment_id)
)
SELECT category_name AS category, count(*) AS orders,
       CASE WHEN bool_or(x_varies) THEN sum(x * y) / sum(x * x) END AS elasticity,
       CASE WHEN bool_or(x_varies) AND bool_or(y_varies)
            THEN sum(x * y) ^ 2 / (sum(x * x) * sum(y * y)) END AS r_squared
FROM centred
GROUP BY 1
