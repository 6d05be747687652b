SELECT order_id, order_date AS booked_on, purch_amt::DECIMAL(28, 8)::DECIMAL(18, 2) AS amount
FROM retail_orders
