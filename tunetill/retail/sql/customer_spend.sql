SELECT customer_id, sum(purch_amt::DECIMAL(28, 8))::DECIMAL(18, 2)::DOUBLE AS amount
FROM retail_orders
GROUP BY ALL
