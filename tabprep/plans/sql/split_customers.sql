-- Customers (copies once) ranked by md5('1234:' || id): the first ceil(0.2 n)
-- are test, the next ceil(0.3 (n - test)) validate, the rest train.
WITH c AS (SELECT DISTINCT customer_id, gender, age, annual_income, spending_score FROM mall_customers),
r AS (SELECT *, row_number() OVER (ORDER BY md5('1234:' || customer_id::VARCHAR), customer_id) - 1 AS rk,
             count(*) OVER () AS n FROM c),
s AS (SELECT *, ceil(0.2 * n) AS t FROM r)
SELECT customer_id,
       CASE WHEN rk < t THEN 'test' WHEN rk < t + ceil(0.3 * (n - t)) THEN 'validate' ELSE 'train' END AS split,
       gender, age, annual_income, spending_score
FROM s
