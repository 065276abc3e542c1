-- The feed without its copies.
SELECT DISTINCT * FROM sales_transactions
