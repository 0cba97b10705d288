-- One typed row per PR.
SELECT
    repo_full_name, pr_number, github_pr_id, title, state, author_login, author_id,
    created_at, merged_at, closed_at,
    lines_added::BIGINT AS lines_added,
    lines_deleted::BIGINT AS lines_deleted,
    changed_files::BIGINT AS files_changed,
    commits::BIGINT AS commits_count,
    comments::BIGINT AS comments_count,
    review_comments::BIGINT AS review_comments_count,
    cycle_seconds / 3600 AS cycle_time_hours,
    false AS is_reviewed,
    strftime(created_at, '%Y%m%d')::INTEGER AS date_key,
    ingest_pos
FROM current_pull_requests
