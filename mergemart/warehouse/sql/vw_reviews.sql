-- Review facts with repository, user and day.
SELECT
    github_review_id, github_pr_id, review_state, submitted_at, response_time_hours, comments_count, is_first_review,
    date_key, repo_full_name, repo_name, org_name, u.login AS reviewer_login, u.display_name AS reviewer_name,
    d.* EXCLUDE (date_key, is_weekend)
FROM fact_reviews_load f
JOIN dim_repositories_load r ON r.full_name = f.repo_full_name
JOIN calendar_days d USING (date_key)
LEFT JOIN dim_users_enrich u ON u.github_user_id = f.reviewer_user_id
