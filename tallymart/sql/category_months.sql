-- Each category's revenue in every month from its first sale to its last.
WITH sold AS (
  SELECT category, month_start AS month, sum(net_revenue) AS revenue FROM category_facts GROUP BY 1, 2
), spanned AS (
  SELECT category, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM sold GROUP BY category
)
SELECT category, month, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue
FROM spanned LEFT JOIN sold USING (category, month)
