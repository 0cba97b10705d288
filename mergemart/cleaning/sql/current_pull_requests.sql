-- The newest record of each PR, with the seconds that it took to merge.
SELECT *, date_diff('second', created_at, merged_at) AS cycle_seconds
FROM typed_pull_requests
QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY extracted_at DESC, ingest_pos) = 1
