-- Merged PRs per repository, calendar year and ISO week.
SELECT repo_full_name, strftime(merged_at, '%Y-W%V') AS week_str, count(*) AS merge_count
FROM current_pull_requests
WHERE merged_at IS NOT NULL
GROUP BY ALL
