-- The PR facts after a batch up to the end of 2024 and a batch with the rest.
WITH offered AS (
    SELECT *, extracted_at >= '2025-01-01' AS is_late
    FROM screened_pull_requests
    QUALIFY row_number() OVER (
        PARTITION BY is_late, repo_full_name, pr_number ORDER BY extracted_at DESC, ingest_pos
    ) = 1
)
SELECT
    repo_full_name,
    github_pr_id,
    first_value(COLUMNS(['pr_number', 'title', 'author_login', 'created_at', 'date_key'])) OVER applied,
    state, merged_at, closed_at, lines_added, lines_deleted, files_changed,
    commits_count, comments_count, review_comments_count, cycle_time_hours,
    CASE
        WHEN NOT is_late THEN 'kept'
        WHEN first_value(is_late) OVER applied THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM offered
WHERE reason IS NULL
WINDOW applied AS (PARTITION BY repo_full_name, github_pr_id ORDER BY is_late, ingest_pos)
QUALIFY lead(ingest_pos) OVER applied IS NULL
