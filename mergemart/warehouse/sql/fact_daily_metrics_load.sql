-- The daily facts with PR activity alone.
SELECT *, 0::BIGINT AS test_file_count, 0::BIGINT AS production_file_count, NULL::DECIMAL(6, 4) AS test_coverage_ratio
FROM daily_activity
