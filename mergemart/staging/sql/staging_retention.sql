-- Per day, the staged records that a purge up to the start of 2025 keeps and removes.
WITH records AS (
    SELECT 'raw_pull_requests' AS source, extracted_at,
        ingest_pos IN (SELECT ingest_pos FROM current_pull_requests) AS is_current
    FROM typed_pull_requests
    UNION ALL
    SELECT 'raw_reviews', extracted_at, ingest_pos IN (SELECT ingest_pos FROM current_reviews)
    FROM typed_reviews
)
SELECT
    source,
    extracted_at::DATE AS extract_date,
    count(*) FILTER (is_current OR extracted_at >= '2025-01-01') AS kept_rows,
    count(*) FILTER (NOT is_current AND extracted_at < '2025-01-01') AS purged_rows
FROM records
GROUP BY ALL
