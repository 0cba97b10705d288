-- The current PRs created in the last 90 days, or at an unknown time; times are read leniently.
SELECT * FROM (
    SELECT
        repo_full_name, pr_number, github_pr_id, state,
        CASE WHEN regexp_full_match(
            created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at
    FROM raw_pull_requests
    QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY extracted_at DESC, ingest_pos) = 1
)
WHERE created_at IS NULL OR created_at >= (SELECT max(extracted_at) - INTERVAL 90 DAY FROM typed_pull_requests)
