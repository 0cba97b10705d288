-- The outcome of each repository's batch of each extraction.
WITH counted AS (
    SELECT * FROM screened_pull_requests
    QUALIFY ingest_pos = min(ingest_pos) OVER (PARTITION BY repo_full_name, extracted_at, pr_number)
)
SELECT
    repo_full_name,
    extracted_at,
    count(*) AS row_count,
    count(broken_constraint) AS bad_rows,
    min(ingest_pos) FILTER (broken_constraint IS NOT NULL) AS first_bad_pos,
    CASE WHEN NOT contains(repo_full_name, '/') THEN 'skipped' WHEN bad_rows > 0 THEN 'aborted' ELSE 'committed'
        END AS outcome,
    CASE WHEN outcome = 'committed' THEN row_count ELSE 0 END AS written_rows
FROM counted
GROUP BY repo_full_name, extracted_at
