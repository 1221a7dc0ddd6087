-- with: dim_customers
SELECT * FROM dim_customers
