-- How many of each author's PRs each other user reviewed.
SELECT author_id, reviewer_id, count(DISTINCT (repo_full_name, pr_number)) AS weight
FROM current_pull_requests
JOIN current_reviews USING (repo_full_name, pr_number)
WHERE author_id <> reviewer_id
GROUP BY ALL
