-- with: silver_counts
SELECT * FROM silver_counts
