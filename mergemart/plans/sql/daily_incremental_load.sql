-- The PR facts after applying every extraction in turn.
WITH versions AS (
    SELECT * FROM screened_pull_requests
    QUALIFY ingest_pos = min(ingest_pos) OVER (PARTITION BY repo_full_name, pr_number, extracted_at)
), facts AS (
    SELECT
        repo_full_name, github_pr_id,
        first_value(COLUMNS(['pr_number', 'title', 'created_at'])) OVER applied,
        state, merged_at, cycle_time_hours, extracted_at
    FROM versions
    WHERE reason IS NULL
    WINDOW applied AS (PARTITION BY repo_full_name, github_pr_id ORDER BY extracted_at, ingest_pos)
    QUALIFY lead(ingest_pos) OVER applied IS NULL
)
SELECT
    * EXCLUDE (extracted_at),
    EXISTS (
        SELECT 1 FROM raw_reviews r WHERE r.repo_full_name = f.repo_full_name AND r.pr_number = f.pr_number
    ) AS is_reviewed,
    extracted_at AS last_extracted_at
FROM facts f
