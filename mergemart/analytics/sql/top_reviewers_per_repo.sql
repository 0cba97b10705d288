-- The three people who review most in each repository.
WITH workloads AS (
    SELECT repo_full_name, reviewer_id, count(DISTINCT pr_number) AS pr_count, count(*) AS review_count
    FROM current_reviews
    WHERE reviewer_id IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT repo_full_name, count(DISTINCT pr_number) AS reviewed
    FROM current_reviews
    WHERE reviewer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    repo_full_name,
    (row_number() OVER (PARTITION BY repo_full_name ORDER BY pr_count DESC, review_count DESC, reviewer_id))::INTEGER
        AS rank,
    reviewer_id, pr_count, review_count,
    pr_count / reviewed AS pr_share
FROM workloads
JOIN totals USING (repo_full_name)
QUALIFY rank <= 3
