-- The daily facts with both PR activity and test-file counts.
SELECT
    repo_full_name,
    date_key,
    coalesce(COLUMNS('_prs$|^total_commits$|^active_contributors$|_file_count$'), 0),
    test_coverage_ratio
FROM daily_activity
FULL JOIN (
    SELECT * FROM file_snapshot_load
    WHERE date_key BETWEEN 20200101 AND 20301231 AND repo_full_name IN (SELECT repo_full_name FROM raw_pull_requests)
) USING (repo_full_name, date_key)
