-- PR activity per repository and day of creation.
SELECT
    repo_full_name,
    strftime(created_at, '%Y%m%d')::INTEGER AS date_key,
    count(*) FILTER (merged_at IS NULL AND closed_at IS NULL) AS open_prs,
    count(merged_at) AS merged_prs,
    sum(coalesce(commits, 0))::BIGINT AS total_commits,
    count(DISTINCT [author_login]) AS active_contributors
FROM current_pull_requests
WHERE contains(repo_full_name, '/') AND year(created_at) BETWEEN 2020 AND 2030
GROUP BY ALL
