-- PR facts with repository, author and day.
SELECT
    repo_full_name, github_pr_id, pr_number, title, state, created_at, merged_at, cycle_time_hours, is_reviewed,
    date_key, repo_name, org_name, u.login AS author_login, u.display_name AS author_name, d.* EXCLUDE (date_key)
FROM fact_pull_requests_load f
JOIN dim_repositories_load r ON r.full_name = f.repo_full_name
JOIN calendar_days d USING (date_key)
LEFT JOIN dim_users_enrich u ON u.github_user_id = f.author_user_id
