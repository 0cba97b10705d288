-- Review facts per user and state.
SELECT
    reviewer_user_id,
    review_state,
    login AS reviewer_login,
    count(*) AS review_count,
    count(DISTINCT (repo_full_name, github_pr_id)) AS pr_count,
    count(DISTINCT repo_full_name) AS repo_count,
    count(*) FILTER (is_first_review) AS first_review_count,
    count(*) FILTER (comments_count > 0) AS commented_count,
    (((sum(response_time_hours) * 200)::BIGINT + review_count) // (2 * review_count) * 0.01)::DECIMAL(10, 2)
        AS avg_response_hours
FROM fact_reviews_load f
JOIN dim_users_load u ON u.github_user_id = f.reviewer_user_id
GROUP BY reviewer_user_id, review_state, login
