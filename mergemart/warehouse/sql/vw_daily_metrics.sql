-- Daily facts with repository and day.
SELECT
    f.*,
    split_part(repo_full_name, '/', 2) AS repo_name,
    split_part(repo_full_name, '/', 1) AS org_name,
    d.* EXCLUDE (date_key)
FROM daily_metrics_with_test_files f
JOIN calendar_days d USING (date_key)
