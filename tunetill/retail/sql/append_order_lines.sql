SELECT
    c.customer_id, cust_name, c.city AS customer_city, grade, order_id, order_date, purch_amt,
    o.salesman_id, s.name AS salesman_name, s.city AS salesman_city, commission
FROM (FROM customer_lo UNION ALL FROM customer_ny) c
LEFT JOIN retail_orders o ON o.customer_id = c.customer_id
LEFT JOIN (FROM salesman_lo UNION ALL FROM salesman_ny) s ON s.salesman_id = o.salesman_id
