-- with: dim_stores
SELECT * FROM dim_stores
