-- Every clean review with its PR's id and the reason, if any, why it cannot be a fact.
SELECT
    r.*,
    f.github_pr_id,
    CASE
        WHEN r.repo_full_name NOT IN (SELECT full_name FROM dim_repositories_load) THEN 'unknown_repository'
        WHEN f.github_pr_id IS NULL THEN 'unknown_pull_request'
        WHEN submitted_at IS NULL THEN 'time_missing'
        WHEN year(submitted_at) NOT BETWEEN 2020 AND 2030 THEN 'outside_calendar'
        WHEN response_time_hours < 0 THEN 'negative_hours'
        WHEN coalesce(review_state, '') NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED', 'PENDING')
            THEN 'state_invalid'
    END AS reason
FROM review_clean r
LEFT JOIN pull_request_facts f USING (repo_full_name, pr_number)
