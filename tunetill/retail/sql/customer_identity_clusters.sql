WITH RECURSIVE names AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(cust_name, ' ')), '') AS name,
        nullif(lower(trim(city, ' ')), '') AS city
    FROM (FROM customer_lo UNION ALL FROM customer_ny) WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM names a JOIN names b USING (name, city)
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM names
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
