SELECT 'customer' AS entity, customer_id AS id, count(*) AS n_rows,
    count(DISTINCT (cust_name, city, grade, salesman_id)) AS n_versions,
    count(DISTINCT region) = 2 AS in_both_regions,
    concat_ws(',', if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [cust_name]) > 1, 'cust_name', NULL),
        if(count(DISTINCT [grade]) > 1, 'grade', NULL),
        if(count(DISTINCT [salesman_id]) > 1, 'salesman_id', NULL)) AS differing_columns
FROM (SELECT *, 'lo' AS region FROM customer_lo UNION ALL SELECT *, 'ny' FROM customer_ny)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING n_versions > 1
UNION ALL
SELECT 'salesman', salesman_id, count(*), count(DISTINCT (name, city, commission)) AS n_versions,
    count(DISTINCT region) = 2,
    concat_ws(',', if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [commission]) > 1, 'commission', NULL),
        if(count(DISTINCT [name]) > 1, 'name', NULL))
FROM (SELECT *, 'lo' AS region FROM salesman_lo UNION ALL SELECT *, 'ny' FROM salesman_ny)
WHERE salesman_id IS NOT NULL GROUP BY salesman_id HAVING n_versions > 1
