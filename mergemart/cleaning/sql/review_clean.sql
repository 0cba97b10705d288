-- One typed row per review; the first review is chosen before repeats are dropped.
SELECT
    r.github_review_id, r.pr_number, r.repo_full_name, r.reviewer_login, r.reviewer_id,
    r.state AS review_state,
    r.submitted_at,
    date_diff('second', p.created_at, r.submitted_at) / 3600 AS response_time_hours,
    (r.body_length > 0)::BIGINT AS comments_count,
    CASE WHEN r.submitted_at IS NOT NULL THEN row_number() OVER (
        PARTITION BY r.repo_full_name, r.pr_number
        ORDER BY r.submitted_at NULLS LAST, r.extracted_at DESC, r.ingest_pos
    ) = 1 END AS is_first_review,
    strftime(r.submitted_at, '%Y%m%d')::INTEGER AS date_key,
    r.ingest_pos
FROM typed_reviews r
LEFT JOIN current_pull_requests p USING (repo_full_name, pr_number)
QUALIFY row_number() OVER (PARTITION BY r.github_review_id ORDER BY r.extracted_at DESC, r.ingest_pos) = 1
