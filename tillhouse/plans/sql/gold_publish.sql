-- with: gold_counts
SELECT * FROM gold_counts
