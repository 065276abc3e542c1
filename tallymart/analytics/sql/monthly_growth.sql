SELECT m.*, rounded_ratio(100 * (m.revenue - a.revenue), abs(a.revenue)) AS mom_pct,
       rounded_ratio(100 * (m.revenue - b.revenue), abs(b.revenue)) AS yoy_pct,
       sum(m.revenue) OVER (PARTITION BY m.category, year(m.month) ORDER BY m.month) AS ytd_revenue
FROM category_months m
LEFT JOIN category_months a ON a.category = m.category AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN category_months b ON b.category = m.category AND b.month = m.month - INTERVAL 1 YEAR
