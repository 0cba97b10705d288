-- The PR facts with the inferred method of each merge.
WITH evidence AS (
    SELECT
        repo_full_name,
        github_pr_id,
        CASE
            WHEN EXISTS (
                SELECT 1 FROM current_pull_requests c
                WHERE c.repo_full_name = p.repo_full_name AND c.base_branch = p.head_branch
                    AND c.base_branch IS DISTINCT FROM c.head_branch
                    AND coalesce(coalesce(c.merged_at, c.closed_at) > p.merged_at, true)
            ) THEN 'branch_built_on'
            WHEN commits = 1 THEN 'single_commit'
        END AS basis
    FROM current_pull_requests p
    WHERE merged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_full_name, github_pr_id ORDER BY extracted_at DESC, ingest_pos) = 1
)
SELECT
    f.repo_full_name, f.github_pr_id, pr_number, state, merged_at,
    CASE basis WHEN 'branch_built_on' THEN 'merge' WHEN 'single_commit' THEN 'rebase' END AS merge_method,
    basis AS merge_method_basis
FROM pull_request_facts f
LEFT JOIN evidence e
    ON e.repo_full_name = f.repo_full_name AND e.github_pr_id = f.github_pr_id AND f.merged_at IS NOT NULL
