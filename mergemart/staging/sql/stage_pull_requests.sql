-- The newest record of each PR of a tracked repository.
SELECT
    f.github_pr_id,
    coalesce(m.github_repo_id, s.stand_in_id) AS github_repo_id,
    f.repo_full_name, f.pr_number, f.state, f.author_login, f.created_at, f.updated_at, f.lines_added,
    d.payload AS raw_payload,
    f.extracted_at
FROM pr_payload_flatten f
JOIN payload_documents d ON d.source = 'pr_payloads' AND d.ingest_pos = f.ingest_pos
JOIN stand_in_repo_ids s ON s.full_name = f.repo_full_name
LEFT JOIN latest_repo_metadata m ON m.full_name = f.repo_full_name
WHERE f.github_pr_id IS NOT NULL AND f.pr_number IS NOT NULL
    AND EXISTS (SELECT 1 FROM repo_tracking t WHERE t.org = d.owner AND t.repo = d.repo)
QUALIFY row_number() OVER (
    PARTITION BY f.github_pr_id, coalesce(m.github_repo_id, s.stand_in_id) ORDER BY f.extracted_at DESC, f.ingest_pos
) = 1
