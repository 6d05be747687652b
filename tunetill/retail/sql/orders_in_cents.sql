SELECT * REPLACE (purch_amt::DECIMAL(28, 8)::DECIMAL(18, 2) AS purch_amt) FROM retail_orders
