-- The nightly PR facts with the size of their last loadable version, and their reviews.
WITH sizes AS (
    SELECT repo_full_name, github_pr_id, lines_added, lines_deleted, files_changed
    FROM (
        SELECT * FROM screened_pull_requests
        QUALIFY ingest_pos = min(ingest_pos) OVER (PARTITION BY repo_full_name, pr_number, extracted_at)
    )
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_full_name, github_pr_id ORDER BY extracted_at DESC, ingest_pos DESC
    ) = 1
), answers AS (
    SELECT
        repo_full_name, github_pr_id, count(*) AS reviews,
        max(response_time_hours) FILTER (is_first_review) AS first_response_hours
    FROM incremental_review_facts
    GROUP BY ALL
)
SELECT f.*, lines_added, lines_deleted, files_changed, coalesce(reviews, 0) AS review_count, first_response_hours
FROM daily_incremental_load f
JOIN sizes USING (repo_full_name, github_pr_id)
LEFT JOIN answers USING (repo_full_name, github_pr_id)
