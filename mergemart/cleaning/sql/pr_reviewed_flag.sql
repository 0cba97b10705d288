-- Whether each PR has a current review.
SELECT
    repo_full_name, pr_number, github_pr_id,
    EXISTS (
        SELECT 1 FROM current_reviews r WHERE r.repo_full_name = p.repo_full_name AND r.pr_number = p.pr_number
    ) AS is_reviewed
FROM current_pull_requests p
