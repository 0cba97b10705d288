-- Review coverage with bot reviews set aside.
WITH per_pr AS (
    SELECT
        repo_full_name,
        count(github_review_id) AS reviews,
        count(*) FILTER (reviewer_id IN (SELECT github_user_id FROM bot_ids)) AS by_bots
    FROM current_pull_requests
    LEFT JOIN current_reviews USING (repo_full_name, pr_number)
    GROUP BY repo_full_name, pr_number
)
SELECT
    repo_full_name,
    count(*) AS pr_count,
    count(*) FILTER (reviews > by_bots) AS human_reviewed,
    count(*) FILTER (reviews > 0 AND reviews = by_bots) AS bot_only,
    count(*) FILTER (reviews = 0) AS unreviewed,
    ((2000 * human_reviewed + pr_count) // (2 * pr_count) * 0.1)::DECIMAL(4, 1) AS human_coverage_pct
FROM per_pr
GROUP BY repo_full_name
