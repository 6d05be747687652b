SELECT * REPLACE (coalesce(purch_amt, 0) AS purch_amt) FROM retail_orders
