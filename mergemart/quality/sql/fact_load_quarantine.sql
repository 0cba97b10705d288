-- The clean rows that the fact loads turn away.
SELECT 'fact_pull_requests' AS target, ingest_pos, repo_full_name, pr_number, reason
FROM screened_pull_requests
SEMI JOIN current_pull_requests USING (ingest_pos)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'fact_reviews', ingest_pos, repo_full_name, pr_number, reason
FROM screened_reviews
WHERE reason IS NOT NULL
