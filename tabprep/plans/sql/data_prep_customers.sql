-- Customer rows as stored with at least 3 of the 4 data fields present.
SELECT customer_id, gender, age, annual_income, spending_score FROM mall_customers
WHERE CAST(gender IS NOT NULL AS INTEGER) + CAST(age IS NOT NULL AS INTEGER) + CAST(annual_income IS NOT NULL AS INTEGER) + CAST(spending_score IS NOT NULL AS INTEGER) >= 3
