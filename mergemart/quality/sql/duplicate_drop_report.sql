-- Per extraction, its new, known and repeated records.
WITH records AS (
    SELECT 'raw_pull_requests' AS source, repo_full_name || '#' || pr_number AS id, ingest_pos, extracted_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_pos, run_id))))::VARCHAR AS content
    FROM raw_pull_requests
    UNION ALL
    SELECT 'raw_reviews', github_review_id::VARCHAR, ingest_pos, extracted_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_pos, run_id))))::VARCHAR
    FROM raw_reviews
), judged AS (
    SELECT
        source,
        extracted_at,
        row_number() OVER same_run = 1 AS is_kept,
        content <> first_value(content) OVER same_run AS differs,
        extracted_at = min(extracted_at) OVER (PARTITION BY source, id) AS is_new
    FROM records
    WINDOW same_run AS (PARTITION BY source, id, extracted_at ORDER BY ingest_pos)
)
SELECT
    source,
    extracted_at AT TIME ZONE 'UTC' AS extracted_at,
    count(*) AS row_count,
    count(*) FILTER (is_kept AND is_new) AS new_keys,
    count(*) FILTER (is_kept AND NOT is_new) AS known_keys,
    count(*) FILTER (NOT is_kept) AS dropped_rows,
    count(*) FILTER (differs) AS conflicting_rows
FROM judged
GROUP BY ALL
