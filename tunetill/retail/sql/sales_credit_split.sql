WITH sales AS (
    SELECT salesman_id, owners, purch_amt::DECIMAL(28, 8) AS amount
    FROM retail_orders
    JOIN (
        SELECT customer_id, list(DISTINCT salesman_id) AS owners
        FROM (FROM customer_lo UNION ALL FROM customer_ny)
        WHERE salesman_id IS NOT NULL GROUP BY customer_id
    ) USING (customer_id)
    WHERE salesman_id IS NOT NULL
), credits AS (
    SELECT salesman_id, if(salesman_id IN owners, 'own', 'won') AS kind, amount FROM sales
    UNION ALL
    SELECT unnest(owners), 'lost', amount FROM sales WHERE salesman_id NOT IN owners
)
SELECT salesman_id, coalesce(sum(amount) FILTER (kind = 'own'), 0)::DECIMAL(18, 2) AS own_amount,
    coalesce(sum(amount) FILTER (kind = 'won'), 0)::DECIMAL(18, 2) AS won_amount,
    coalesce(sum(amount) FILTER (kind = 'lost'), 0)::DECIMAL(18, 2) AS lost_amount
FROM credits
GROUP BY salesman_id
