-- The review facts after applying every extraction in turn, against the final PR facts.
WITH targets AS (
    SELECT repo_full_name, pr_number, github_pr_id, created_at FROM daily_incremental_load
    QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY github_pr_id) = 1
), review_versions AS (
    SELECT * FROM typed_reviews
    QUALIFY ingest_pos = min(ingest_pos) OVER (PARTITION BY github_review_id, extracted_at)
), folded AS (
    SELECT
        github_review_id,
        first_value(COLUMNS(['repo_full_name', 'pr_number', 'github_pr_id', 'submitted_at'])) OVER applied,
        state AS review_state,
        ((date_diff('second', created_at, v.submitted_at) + 18) // 36 * 0.01)::DECIMAL(10, 2) AS response_time_hours,
        (body_length > 0)::BIGINT AS comments_count
    FROM (SELECT * FROM review_versions JOIN targets USING (repo_full_name, pr_number)) v
    WHERE year(v.submitted_at) BETWEEN 2020 AND 2030 AND v.submitted_at >= created_at
        AND state IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED', 'PENDING')
    WINDOW applied AS (PARTITION BY github_review_id ORDER BY extracted_at)
    QUALIFY lead(ingest_pos) OVER applied IS NULL
)
SELECT
    github_review_id, repo_full_name, github_pr_id, f.submitted_at,
    strftime(f.submitted_at, '%Y%m%d')::INTEGER AS date_key,
    f.review_state, f.response_time_hours, f.comments_count,
    coalesce(c.is_first_review, false) AS is_first_review
FROM folded f
LEFT JOIN review_clean c USING (github_review_id, repo_full_name, pr_number)
