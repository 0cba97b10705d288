-- The PR facts with their author and reviewed flag.
SELECT
    f.repo_full_name, f.github_pr_id, u.github_user_id AS author_user_id, date_key, f.pr_number, title, state,
    created_at, merged_at, closed_at, lines_added, lines_deleted, files_changed,
    commits_count, comments_count, review_comments_count, cycle_time_hours,
    r.is_reviewed, NULL::VARCHAR AS merge_method
FROM pull_request_facts f
JOIN pr_reviewed_flag r ON r.repo_full_name = f.repo_full_name AND r.pr_number = f.last_number
LEFT JOIN dim_users_load u ON u.login = f.author_login
