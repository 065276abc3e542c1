SELECT * EXCLUDE (z_score, is_outlier), row_number() OVER (ORDER BY year, month, month_name)::INT AS sort_order
FROM scored_months
