-- Each day's activity, and how it differs from what the records up to the end of 2024 gave.
WITH earlier_prs AS (
    SELECT * FROM typed_pull_requests WHERE extracted_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY extracted_at DESC, ingest_pos) = 1
), earlier AS (
    SELECT
        repo_full_name,
        strftime(created_at, '%Y%m%d')::INTEGER AS date_key,
        [
            count(*) FILTER (merged_at IS NULL AND closed_at IS NULL),
            count(merged_at),
            sum(coalesce(commits, 0))::BIGINT,
            count(DISTINCT [author_login])
        ] AS measures
    FROM earlier_prs
    WHERE contains(repo_full_name, '/') AND year(created_at) BETWEEN 2020 AND 2030
    GROUP BY ALL
)
SELECT
    repo_full_name, date_key, open_prs, merged_prs, total_commits, active_contributors,
    CASE
        WHEN measures IS NULL THEN 'inserted'
        WHEN open_prs IS NULL THEN 'deleted'
        WHEN measures = [open_prs, merged_prs, total_commits, active_contributors] THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM daily_activity
FULL JOIN earlier USING (repo_full_name, date_key)
