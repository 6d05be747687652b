WITH appended AS (
    SELECT s.name, s.city, coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS total
    FROM (FROM customer_lo UNION ALL FROM customer_ny) c
    JOIN retail_orders o ON o.customer_id = c.customer_id
    JOIN (FROM salesman_lo UNION ALL FROM salesman_ny) s ON s.salesman_id = o.salesman_id
    GROUP BY ALL
), refreshed AS (
    SELECT s.name, s.city, coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS total
    FROM (FROM customer_lo UNION FROM customer_ny) c
    JOIN retail_orders o ON o.customer_id = c.customer_id
    JOIN (FROM salesman_lo UNION FROM salesman_ny) s ON s.salesman_id = o.salesman_id
    GROUP BY ALL
), once AS (
    SELECT name, city, coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS total
    FROM retail_orders
    JOIN (SELECT DISTINCT salesman_id, name, city FROM (FROM salesman_lo UNION ALL FROM salesman_ny))
        USING (salesman_id)
    WHERE customer_id IN (SELECT customer_id FROM (FROM customer_lo UNION ALL FROM customer_ny))
    GROUP BY ALL
)
SELECT a.name, a.city, a.total AS append_total, r.total AS refresh_total, o.total AS once_total,
    a.total = r.total AND r.total = o.total AS agree
FROM appended a
JOIN refreshed r ON r.name IS NOT DISTINCT FROM a.name AND r.city IS NOT DISTINCT FROM a.city
JOIN once o ON o.name IS NOT DISTINCT FROM a.name AND o.city IS NOT DISTINCT FROM a.city
