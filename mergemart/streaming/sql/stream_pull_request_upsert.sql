-- Each PR as of its most recently updated record.
SELECT
    repo_full_name, pr_number, ingest_pos, github_pr_id, title,
    CASE WHEN merged_at IS NULL THEN state ELSE 'merged' END AS state,
    updated_at, created_at, merged_at,
    date_diff('second', created_at, merged_at) / 3600 AS cycle_time_hours
FROM typed_pull_requests
QUALIFY row_number() OVER (
    PARTITION BY repo_full_name, pr_number ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, ingest_pos
) = 1
