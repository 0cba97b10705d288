-- Every raw PR record in the form of a fact, with the reason, if any, why it cannot be one.
SELECT
    ingest_pos, extracted_at, repo_full_name, github_pr_id, pr_number, title, author_login,
    created_at, merged_at, closed_at,
    strftime(created_at, '%Y%m%d')::INTEGER AS date_key,
    CASE WHEN merged_at IS NULL THEN p.state ELSE 'merged' END AS state,
    lines_added::BIGINT AS lines_added,
    lines_deleted::BIGINT AS lines_deleted,
    changed_files::BIGINT AS files_changed,
    commits::BIGINT AS commits_count,
    coalesce(comments, 0)::BIGINT AS comments_count,
    coalesce(review_comments, 0)::BIGINT AS review_comments_count,
    ((date_diff('second', created_at, merged_at) + 18) // 36 * 0.01)::DECIMAL(10, 2) AS cycle_time_hours,
    CASE
        WHEN created_at IS NULL THEN 'time_missing'
        WHEN year(created_at) NOT BETWEEN 2020 AND 2030 THEN 'outside_calendar'
        WHEN merged_at < created_at THEN 'negative_hours'
        WHEN merged_at IS NULL AND coalesce(p.state, '') NOT IN ('open', 'closed', 'merged') THEN 'state_invalid'
        WHEN length(title) > 1024 THEN 'title_too_long'
    END AS broken_constraint,
    CASE WHEN contains(repo_full_name, '/') THEN broken_constraint ELSE 'unknown_repository' END AS reason
FROM typed_pull_requests p
