-- PRs, merges, median cycle time and peer reviews per author id.
WITH peers AS (
    SELECT repo_full_name, pr_number, reviewer_id
    FROM review_clean JOIN pr_clean USING (repo_full_name, pr_number)
    WHERE (reviewer_id = author_id) IS NOT TRUE
)
SELECT
    author_id,
    count(*) AS pr_count,
    count(DISTINCT repo_full_name) AS repo_count,
    count(merged_at) AS merged_count,
    median(cycle_time_hours) FILTER (cycle_time_hours >= 0) AS median_cycle_hours,
    coalesce(sum(received), 0)::BIGINT AS reviews_received,
    count(merged_at) FILTER (received IS NULL) AS merged_unreviewed,
    (SELECT count(*) FROM peers WHERE reviewer_id = author_id) AS reviews_given
FROM pr_clean
LEFT JOIN (SELECT repo_full_name, pr_number, count(*) AS received FROM peers GROUP BY ALL)
    USING (repo_full_name, pr_number)
WHERE author_id IS NOT NULL
GROUP BY author_id
