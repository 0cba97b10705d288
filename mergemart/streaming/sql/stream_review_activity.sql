-- Distinct reviews, approvals, PRs and people per repository and day.
SELECT
    repo_full_name,
    submitted_at::DATE AS review_date,
    count(DISTINCT github_review_id) AS review_count,
    count(DISTINCT github_review_id) FILTER (state = 'APPROVED') AS approved_count,
    count(DISTINCT pr_number) AS pr_count,
    count(DISTINCT reviewer_id) AS reviewer_count
FROM typed_reviews
WHERE submitted_at IS NOT NULL
GROUP BY ALL
