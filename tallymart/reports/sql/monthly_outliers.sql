SELECT * EXCLUDE (is_outlier),
       row_number() OVER (ORDER BY z_score DESC, year, month, month_name)::INT AS sort_order
FROM scored_months
WHERE is_outlier
