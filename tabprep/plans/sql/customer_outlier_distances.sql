-- Distances above the upper and below the lower 1.5-IQR fence per customer.
WITH c AS (SELECT DISTINCT customer_id, gender, age, annual_income, spending_score FROM mall_customers),
f_age AS (SELECT quantile_cont(age, 0.25) - 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS lo, quantile_cont(age, 0.75) + 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS hi FROM c),
f_annual_income AS (SELECT quantile_cont(annual_income, 0.25) - 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS lo, quantile_cont(annual_income, 0.75) + 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS hi FROM c),
f_spending_score AS (SELECT quantile_cont(spending_score, 0.25) - 1.5 * (quantile_cont(spending_score, 0.75) - quantile_cont(spending_score, 0.25)) AS lo, quantile_cont(spending_score, 0.75) + 1.5 * (quantile_cont(spending_score, 0.75) - quantile_cont(spending_score, 0.25)) AS hi FROM c),
d AS (SELECT customer_id, CASE WHEN age IS NULL THEN NULL ELSE greatest(age - (SELECT hi FROM f_age), 0.0) END AS age_upper_outliers, CASE WHEN annual_income IS NULL THEN NULL ELSE greatest(annual_income - (SELECT hi FROM f_annual_income), 0.0) END AS annual_income_upper_outliers, CASE WHEN spending_score IS NULL THEN NULL ELSE greatest(spending_score - (SELECT hi FROM f_spending_score), 0.0) END AS spending_score_upper_outliers, CASE WHEN age IS NULL THEN NULL ELSE greatest((SELECT lo FROM f_age) - age, 0.0) END AS age_lower_outliers, CASE WHEN annual_income IS NULL THEN NULL ELSE greatest((SELECT lo FROM f_annual_income) - annual_income, 0.0) END AS annual_income_lower_outliers, CASE WHEN spending_score IS NULL THEN NULL ELSE greatest((SELECT lo FROM f_spending_score) - spending_score, 0.0) END AS spending_score_lower_outliers FROM c)
SELECT * FROM d
