-- Merged PRs per repository and true ISO week.
SELECT repo_full_name, strftime(merged_at, '%G-W%V') AS week_str, count(*) AS merge_count
FROM current_pull_requests
WHERE merged_at IS NOT NULL
GROUP BY ALL
