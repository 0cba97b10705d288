-- The standing verdicts on each merged PR at the moment of its merge.
WITH stances AS (
    SELECT repo_full_name, pr_number, r.state AS stance
    FROM current_reviews r
    JOIN current_pull_requests USING (repo_full_name, pr_number)
    WHERE r.state IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED') AND submitted_at <= merged_at
        AND reviewer_id IS NOT NULL AND reviewer_id IS DISTINCT FROM author_id
    QUALIFY row_number() OVER (
        PARTITION BY repo_full_name, pr_number, reviewer_id ORDER BY submitted_at DESC, github_review_id DESC
    ) = 1
)
SELECT
    repo_full_name, pr_number, merged_at,
    count(*) FILTER (stance = 'APPROVED') AS approvals,
    count(*) FILTER (stance = 'CHANGES_REQUESTED') AS change_requests,
    CASE WHEN change_requests > 0 THEN 'changes_requested' WHEN approvals > 0 THEN 'approved' ELSE 'unapproved'
        END AS verdict
FROM current_pull_requests
LEFT JOIN stances USING (repo_full_name, pr_number)
WHERE merged_at IS NOT NULL
GROUP BY repo_full_name, pr_number, merged_at
