-- The values that occur with more than one partner.
SELECT check_name, key_value, count(DISTINCT partner) AS partner_count
FROM (
    SELECT 'pr_id' AS check_name, repo_full_name || '#' || github_pr_id AS key_value, pr_number::VARCHAR AS partner
    FROM raw_pull_requests
    UNION ALL SELECT 'pr_number', repo_full_name || '#' || pr_number, github_pr_id::VARCHAR FROM raw_pull_requests
    UNION ALL SELECT 'review_id', github_review_id::VARCHAR, repo_full_name || '#' || pr_number FROM raw_reviews
    UNION ALL SELECT 'user_id', user_id::VARCHAR, login FROM user_sightings WHERE user_id IS NOT NULL
    UNION ALL SELECT 'login', login, user_id::VARCHAR FROM user_sightings
    UNION ALL SELECT 'repo_id', stand_in_id::VARCHAR, full_name FROM stand_in_repo_ids
    WHERE full_name IN (SELECT repo_full_name FROM raw_pull_requests)
)
GROUP BY ALL
HAVING partner_count > 1
