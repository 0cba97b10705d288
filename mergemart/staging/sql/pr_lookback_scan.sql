-- The closed PRs of the look-back, with their number of reviews.
SELECT repo_full_name, pr_number, github_pr_id, created_at, count(DISTINCT github_review_id) AS review_count
FROM recent_pull_requests p
LEFT JOIN raw_reviews USING (repo_full_name, pr_number)
WHERE p.state = 'closed'
GROUP BY ALL
