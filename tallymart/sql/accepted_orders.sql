-- Each order's latest version among the feed's rows without a null.
SELECT *
FROM sales_transactions
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_seq DESC) = 1
