-- Each test-file snapshot against the previous and the first one.
SELECT
    repo_full_name, snapshot_date, test_file_count, test_coverage_ratio,
    (snapshot_date - lag(snapshot_date) OVER history)::INTEGER AS days_since_previous,
    test_file_count - lag(test_file_count) OVER history AS test_file_change,
    (test_coverage_ratio - lag(test_coverage_ratio) OVER history)::DECIMAL(6, 4) AS ratio_change,
    test_file_count - first_value(test_file_count) OVER history AS change_since_first
FROM (SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS snapshot_date FROM file_snapshot_load)
WINDOW history AS (PARTITION BY repo_full_name ORDER BY snapshot_date)
