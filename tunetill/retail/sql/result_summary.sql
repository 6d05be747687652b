SELECT s.name, s.city, coalesce(sum(purch_amt), 0) AS tot_purch_amt
FROM (FROM customer_lo UNION ALL FROM customer_ny) c
LEFT JOIN retail_orders o ON o.customer_id = c.customer_id
LEFT JOIN (FROM salesman_lo UNION ALL FROM salesman_ny) s ON s.salesman_id = o.salesman_id
GROUP BY ALL
