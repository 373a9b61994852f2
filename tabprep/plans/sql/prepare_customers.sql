-- Customers cleaned, trimmed, split, encoded and min-max scaled on train.
WITH c AS (SELECT DISTINCT customer_id, gender, age, annual_income, spending_score FROM mall_customers
  WHERE CAST(gender IS NOT NULL AS INTEGER) + CAST(age IS NOT NULL AS INTEGER) + CAST(annual_income IS NOT NULL AS INTEGER) + CAST(spending_score IS NOT NULL AS INTEGER) >= 3),
f_t1 AS (SELECT quantile_cont(age, 0.25) AS a, quantile_cont(age, 0.75) AS b FROM c),
t1 AS (SELECT s.* FROM c s, f_t1 WHERE s.age > a - 1.5 * (b - a) AND s.age < b + 1.5 * (b - a)),
f_t2 AS (SELECT quantile_cont(annual_income, 0.25) AS a, quantile_cont(annual_income, 0.75) AS b FROM t1),
t2 AS (SELECT s.* FROM t1 s, f_t2 WHERE s.annual_income > a - 1.5 * (b - a) AND s.annual_income < b + 1.5 * (b - a)),
f_t3 AS (SELECT quantile_cont(spending_score, 0.25) AS a, quantile_cont(spending_score, 0.75) AS b FROM t2),
t3 AS (SELECT s.* FROM t2 s, f_t3 WHERE s.spending_score > a - 1.5 * (b - a) AND s.spending_score < b + 1.5 * (b - a)),
r AS (SELECT *, row_number() OVER (ORDER BY md5('1234:' || customer_id::VARCHAR), customer_id) - 1 AS rk, count(*) OVER () AS n FROM t3),
s AS (SELECT *, CASE WHEN rk < ceil(0.2 * n) THEN 'test' WHEN rk < ceil(0.2 * n) + ceil(0.3 * (n - ceil(0.2 * n))) THEN 'validate' ELSE 'train' END AS split FROM r),
mm AS (SELECT min(age) AS a0, max(age) AS a1, min(annual_income) AS i0, max(annual_income) AS i1, min(spending_score) AS s0, max(spending_score) AS s1 FROM s WHERE split = 'train')
SELECT customer_id, split, CASE WHEN lower(trim(gender)) = 'male' THEN 1 ELSE 0 END AS gender_male,
       (age - a0) / CASE WHEN a1 = a0 THEN 1 ELSE a1 - a0 END::DOUBLE AS age,
       (annual_income - i0) / CASE WHEN i1 = i0 THEN 1 ELSE i1 - i0 END::DOUBLE AS annual_income,
       (spending_score - s0) / CASE WHEN s1 = s0 THEN 1 ELSE s1 - s0 END::DOUBLE AS spending_score
FROM s, mm
