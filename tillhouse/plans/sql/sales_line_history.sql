-- with: line_versions
SELECT * FROM line_versions
