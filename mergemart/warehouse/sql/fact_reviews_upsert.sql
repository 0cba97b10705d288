-- The review facts after a batch up to the end of 2024 and a batch with the rest.
WITH offered AS (
    SELECT
        *,
        extracted_at >= '2025-01-01' AS is_late,
        row_number() OVER (
            PARTITION BY is_late, repo_full_name, pr_number
            ORDER BY submitted_at NULLS LAST, extracted_at DESC, ingest_pos
        ) = 1 AS is_first_review
    FROM typed_reviews
    QUALIFY row_number() OVER (PARTITION BY is_late, github_review_id ORDER BY extracted_at DESC, ingest_pos) = 1
)
SELECT
    github_review_id,
    first_value(repo_full_name) OVER applied AS repo_full_name,
    first_value(github_pr_id) OVER applied AS github_pr_id,
    first_value(submitted_at) OVER applied AS submitted_at,
    strftime(first_value(submitted_at) OVER applied, '%Y%m%d')::INTEGER AS date_key,
    r.state AS review_state,
    ((date_diff('second', created_at, r.submitted_at) + 18) // 36 * 0.01)::DECIMAL(10, 2) AS response_time_hours,
    (body_length > 0)::BIGINT AS comments_count,
    is_first_review,
    CASE
        WHEN NOT is_late THEN 'kept'
        WHEN first_value(is_late) OVER applied THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM offered r
JOIN pull_request_facts USING (repo_full_name, pr_number)
WHERE year(r.submitted_at) BETWEEN 2020 AND 2030 AND r.submitted_at >= created_at
    AND r.state IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED', 'PENDING')
WINDOW applied AS (PARTITION BY github_review_id ORDER BY is_late)
QUALIFY lead(is_late) OVER applied IS NULL
