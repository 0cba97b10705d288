-- Every repository that is configured or has data.
SELECT
    repo_full_name,
    s.repo_full_name IS NOT NULL AS is_configured,
    track_test_files,
    default_branch,
    array_to_string(s.patterns, ',') AS patterns,
    count(DISTINCT pr_number) AS pr_count,
    max(extracted_at) AS last_extracted_at
FROM tracking_settings s
FULL JOIN typed_pull_requests USING (repo_full_name)
GROUP BY ALL
