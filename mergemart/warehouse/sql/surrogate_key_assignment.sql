-- Every PR id, with the batch that first held it.
SELECT repo_full_name, github_pr_id, CASE WHEN min(extracted_at) < '2025-01-01' THEN 1 ELSE 2 END AS first_batch
FROM typed_pull_requests
GROUP BY ALL
