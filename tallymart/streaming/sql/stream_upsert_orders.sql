SELECT * FROM accepted_orders
