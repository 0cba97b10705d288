-- Rows per repository of the clean tables as they stood at the start of 2025.
WITH prs AS (
    SELECT * FROM typed_pull_requests WHERE extracted_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY extracted_at DESC, ingest_pos) = 1
), reviews AS (
    SELECT * FROM typed_reviews WHERE extracted_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY github_review_id ORDER BY extracted_at DESC, ingest_pos) = 1
)
SELECT
    repo_full_name,
    count(DISTINCT p.ingest_pos) AS pr_count,
    count(DISTINCT p.ingest_pos) FILTER (merged_at IS NOT NULL) AS merged_count,
    count(DISTINCT p.ingest_pos) FILTER (merged_at IS NULL AND closed_at IS NULL) AS open_count,
    count(DISTINCT p.ingest_pos) FILTER (github_review_id IS NOT NULL) AS reviewed_count,
    count(github_review_id) AS review_count
FROM prs p
FULL JOIN reviews USING (repo_full_name, pr_number)
GROUP BY repo_full_name
