-- with: dim_products
SELECT * FROM dim_products
