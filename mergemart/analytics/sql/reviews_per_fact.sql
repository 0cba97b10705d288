-- Each PR fact with its cycle time in hundredths of an hour and its number of review facts.
SELECT repo_full_name, github_pr_id, is_reviewed, (cycle_time_hours * 100)::BIGINT AS hundredths,
    count(github_review_id) AS reviews
FROM fact_pull_requests_load
LEFT JOIN fact_reviews_load USING (repo_full_name, github_pr_id)
GROUP BY ALL
