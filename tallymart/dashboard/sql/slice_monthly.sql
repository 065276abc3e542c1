SELECT * FROM selected_months
