-- Customers left after sequential 1.5-IQR trims on age, income, spending score.
WITH c AS (SELECT DISTINCT customer_id, gender, age, annual_income, spending_score FROM mall_customers),
f_t1 AS (SELECT quantile_cont(age, 0.25) AS a, quantile_cont(age, 0.75) AS b FROM c),
t1 AS (SELECT s.* FROM c s, f_t1 WHERE s.age > a - 1.5 * (b - a) AND s.age < b + 1.5 * (b - a)),
f_t2 AS (SELECT quantile_cont(annual_income, 0.25) AS a, quantile_cont(annual_income, 0.75) AS b FROM t1),
t2 AS (SELECT s.* FROM t1 s, f_t2 WHERE s.annual_income > a - 1.5 * (b - a) AND s.annual_income < b + 1.5 * (b - a)),
f_t3 AS (SELECT quantile_cont(spending_score, 0.25) AS a, quantile_cont(spending_score, 0.75) AS b FROM t2),
t3 AS (SELECT s.* FROM t2 s, f_t3 WHERE s.spending_score > a - 1.5 * (b - a) AND s.spending_score < b + 1.5 * (b - a))
SELECT * FROM t3
