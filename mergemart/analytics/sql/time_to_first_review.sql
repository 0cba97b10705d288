-- Each PR's earliest review.
SELECT
    repo_full_name,
    pr_number,
    count(github_review_id) AS review_count,
    first(github_review_id ORDER BY submitted_at, github_review_id) FILTER (submitted_at IS NOT NULL)
        AS first_review_id,
    min(submitted_at) AS first_review_at,
    date_diff('second', created_at, first_review_at) / 3600 AS hours_to_first_review
FROM current_pull_requests
LEFT JOIN current_reviews USING (repo_full_name, pr_number)
GROUP BY repo_full_name, pr_number, created_at
