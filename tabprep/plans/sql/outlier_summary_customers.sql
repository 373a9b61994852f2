-- Statistics of the positive outlier distances per distance column.
WITH c AS (SELECT DISTINCT customer_id, gender, age, annual_income, spending_score FROM mall_customers),
f_age AS (SELECT quantile_cont(age, 0.25) - 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS lo, quantile_cont(age, 0.75) + 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS hi FROM c),
f_annual_income AS (SELECT quantile_cont(annual_income, 0.25) - 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS lo, quantile_cont(annual_income, 0.75) + 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS hi FROM c),
f_spending_score AS (SELECT quantile_cont(spending_score, 0.25) - 1.5 * (quantile_cont(spending_score, 0.75) - quantile_cont(spending_score, 0.25)) AS lo, quantile_cont(spending_score, 0.75) + 1.5 * (quantile_cont(spending_score, 0.75) - quantile_cont(spending_score, 0.25)) AS hi FROM c),
d AS (SELECT customer_id, CASE WHEN age IS NULL THEN NULL ELSE greatest(age - (SELECT hi FROM f_age), 0.0) END AS age_upper_outliers, CASE WHEN annual_income IS NULL THEN NULL ELSE greatest(annual_income - (SELECT hi FROM f_annual_income), 0.0) END AS annual_income_upper_outliers, CASE WHEN spending_score IS NULL THEN NULL ELSE greatest(spending_score - (SELECT hi FROM f_spending_score), 0.0) END AS spending_score_upper_outliers, CASE WHEN age IS NULL THEN NULL ELSE greatest((SELECT lo FROM f_age) - age, 0.0) END AS age_lower_outliers, CASE WHEN annual_income IS NULL THEN NULL ELSE greatest((SELECT lo FROM f_annual_income) - annual_income, 0.0) END AS annual_income_lower_outliers, CASE WHEN spending_score IS NULL THEN NULL ELSE greatest((SELECT lo FROM f_spending_score) - spending_score, 0.0) END AS spending_score_lower_outliers FROM c)
SELECT 'age_upper_outliers' AS column_name, count(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS count, avg(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS mean, stddev_samp(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS std, min(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS min, quantile_cont(age_upper_outliers, 0.25) FILTER (WHERE age_upper_outliers > 0) AS q1, quantile_cont(age_upper_outliers, 0.5) FILTER (WHERE age_upper_outliers > 0) AS median, quantile_cont(age_upper_outliers, 0.75) FILTER (WHERE age_upper_outliers > 0) AS q3, max(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS max FROM d
UNION ALL
SELECT 'annual_income_upper_outliers' AS column_name, count(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS count, avg(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS mean, stddev_samp(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS std, min(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS min, quantile_cont(annual_income_upper_outliers, 0.25) FILTER (WHERE annual_income_upper_outliers > 0) AS q1, quantile_cont(annual_income_upper_outliers, 0.5) FILTER (WHERE annual_income_upper_outliers > 0) AS median, quantile_cont(annual_income_upper_outliers, 0.75) FILTER (WHERE annual_income_upper_outliers > 0) AS q3, max(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS max FROM d
UNION ALL
SELECT 'spending_score_upper_outliers' AS column_name, count(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS count, avg(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS mean, stddev_samp(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS std, min(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS min, quantile_cont(spending_score_upper_outliers, 0.25) FILTER (WHERE spending_score_upper_outliers > 0) AS q1, quantile_cont(spending_score_upper_outliers, 0.5) FILTER (WHERE spending_score_upper_outliers > 0) AS median, quantile_cont(spending_score_upper_outliers, 0.75) FILTER (WHERE spending_score_upper_outliers > 0) AS q3, max(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS max FROM d
UNION ALL
SELECT 'age_lower_outliers' AS column_name, count(age_lower_outliers) FILTER (WHERE age_lower_outliers > 0) AS count, avg(age_lower_outliers) FILTER (WHERE age_lower_outliers > 0) AS mean, stddev_samp(age_lower_outliers) FILTER (WHERE age_lower_outliers > 0) AS std, min(age_lower_outliers) FILTER (WHERE age_lower_outliers > 0) AS min, quantile_cont(age_lower_outliers, 0.25) FILTER (WHERE age_lower_outliers > 0) AS q1, quantile_cont(age_lower_outliers, 0.5) FILTER (WHERE age_lower_outliers > 0) AS median, quantile_cont(age_lower_outliers, 0.75) FILTER (WHERE age_lower_outliers > 0) AS q3, max(age_lower_outliers) FILTER (WHERE age_lower_outliers > 0) AS max FROM d
UNION ALL
SELECT 'annual_income_lower_outliers' AS column_name, count(annual_income_lower_outliers) FILTER (WHERE annual_income_lower_outliers > 0) AS count, avg(annual_income_lower_outliers) FILTER (WHERE annual_income_lower_outliers > 0) AS mean, stddev_samp(annual_income_lower_outliers) FILTER (WHERE annual_income_lower_outliers > 0) AS std, min(annual_income_lower_outliers) FILTER (WHERE annual_income_lower_outliers > 0) AS min, quantile_cont(annual_income_lower_outliers, 0.25) FILTER (WHERE annual_income_lower_outliers > 0) AS q1, quantile_cont(annual_income_lower_outliers, 0.5) FILTER (WHERE annual_income_lower_outliers > 0) AS median, quantile_cont(annual_income_lower_outliers, 0.75) FILTER (WHERE annual_income_lower_outliers > 0) AS q3, max(annual_income_lower_outliers) FILTER (WHERE annual_income_lower_outliers > 0) AS max FROM d
UNION ALL
SELECT 'spending_score_lower_outliers' AS column_name, count(spending_score_lower_outliers) FILTER (WHERE spending_score_lower_outliers > 0) AS count, avg(spending_score_lower_outliers) FILTER (WHERE spending_score_lower_outliers > 0) AS mean, stddev_samp(spending_score_lower_outliers) FILTER (WHERE spending_score_lower_outliers > 0) AS std, min(spending_score_lower_outliers) FILTER (WHERE spending_score_lower_outliers > 0) AS min, quantile_cont(spending_score_lower_outliers, 0.25) FILTER (WHERE spending_score_lower_outliers > 0) AS q1, quantile_cont(spending_score_lower_outliers, 0.5) FILTER (WHERE spending_score_lower_outliers > 0) AS median, quantile_cont(spending_score_lower_outliers, 0.75) FILTER (WHERE spending_score_lower_outliers > 0) AS q3, max(spending_score_lower_outliers) FILTER (WHERE spending_score_lower_outliers > 0) AS max FROM d
