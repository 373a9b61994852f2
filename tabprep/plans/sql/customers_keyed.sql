-- Every stored customer row.
SELECT customer_id, gender, age, annual_income, spending_score FROM mall_customers
