-- The share of merged PRs with a review, and with one before the merge.
SELECT
    repo_full_name,
    count(DISTINCT pr_number) AS merged_prs,
    count(DISTINCT pr_number) FILTER (github_review_id IS NOT NULL) AS reviewed_prs,
    count(DISTINCT pr_number) FILTER (submitted_at <= merged_at) AS reviewed_before_merge,
    ((2000 * reviewed_prs + merged_prs) // (2 * merged_prs) * 0.1)::DECIMAL(4, 1) AS coverage_pct,
    ((2000 * reviewed_before_merge + merged_prs) // (2 * merged_prs) * 0.1)::DECIMAL(4, 1) AS before_merge_pct
FROM current_pull_requests
LEFT JOIN current_reviews USING (repo_full_name, pr_number)
WHERE merged_at IS NOT NULL
GROUP BY repo_full_name
