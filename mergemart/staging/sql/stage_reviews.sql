-- The newest record of each review of a staged PR.
SELECT
    r.github_review_id, p.github_pr_id, p.github_repo_id, r.repo_full_name, r.pr_number,
    r.reviewer_login, r.state, r.submitted_at, v.strings['$.body'] AS body, r.extracted_at
FROM review_payload_flatten r
JOIN stage_pull_requests p USING (repo_full_name, pr_number)
JOIN payload_values v ON v.source = 'review_payloads' AND v.ingest_pos = r.ingest_pos
WHERE r.github_review_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.github_review_id ORDER BY r.extracted_at DESC, r.ingest_pos, p.github_pr_id, p.github_repo_id
) = 1
