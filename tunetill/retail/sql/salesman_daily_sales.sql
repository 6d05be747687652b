SELECT salesman_id, order_date, sum(purch_amt::DECIMAL(28, 8))::DECIMAL(18, 2) AS amount
FROM retail_orders
GROUP BY ALL
