-- The facts that match the calendar, a product and a category.
SELECT *, category_name AS category
FROM dated_facts JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
