WITH trends AS (
  SELECT m.*, CASE WHEN count(*) = 13
                   THEN sum(n.revenue * if(abs(date_diff('month', m.month, n.month)) = 6, 1, 2)) / 24 END AS trend
  FROM category_months m
  JOIN category_months n ON n.category = m.category AND abs(date_diff('month', m.month, n.month)) <= 6
  GROUP BY m.category, m.month, m.revenue
), effects AS (
  SELECT category, month(month) AS position, avg(revenue - trend) AS effect,
         effect - avg(effect) OVER (PARTITION BY category) AS seasonal
  FROM trends GROUP BY 1, 2
  QUALIFY sum(count(*)) OVER (PARTITION BY category) >= 24
)
SELECT t.*, seasonal, revenue - trend - seasonal AS remainder, revenue - seasonal AS adjusted
FROM trends t LEFT JOIN effects e ON e.category = t.category AND position = month(t.month)
