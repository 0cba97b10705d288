-- The review records of the PRs of the look-back.
SELECT * REPLACE (extracted_at AT TIME ZONE 'UTC' AS extracted_at)
FROM raw_reviews
SEMI JOIN recent_pull_requests USING (repo_full_name, pr_number)
