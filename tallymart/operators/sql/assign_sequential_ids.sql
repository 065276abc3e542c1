SELECT draft_id, order_date, 99999 + row_number() OVER (ORDER BY order_date NULLS LAST, draft_id) AS order_id
FROM order_drafts
