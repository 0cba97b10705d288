-- The review facts.
SELECT
    github_review_id, repo_full_name, github_pr_id, u.github_user_id AS reviewer_user_id,
    date_key, review_state, submitted_at,
    (((response_time_hours * 3600)::BIGINT + 18) // 36 * 0.01)::DECIMAL(10, 2) AS response_time_hours,
    comments_count, is_first_review
FROM screened_reviews r
LEFT JOIN dim_users_load u ON u.login = r.reviewer_login
WHERE reason IS NULL
