-- Whether each PR got a review within 24 hours.
WITH watched AS (
    SELECT
        repo_full_name, pr_number, created_at, merged_at, closed_at,
        created_at + INTERVAL 24 HOUR AS deadline,
        min(submitted_at) FILTER (submitted_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR) AS first_review_at
    FROM current_pull_requests
    LEFT JOIN current_reviews USING (repo_full_name, pr_number)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    repo_full_name, pr_number, created_at, first_review_at,
    CASE
        WHEN first_review_at IS NOT NULL THEN 'answered'
        WHEN merged_at <= deadline OR closed_at <= deadline THEN 'ended'
        WHEN deadline > greatest(
            (SELECT max(extracted_at) FROM typed_pull_requests), (SELECT max(extracted_at) FROM typed_reviews)
        ) THEN 'waiting'
        ELSE 'overdue'
    END AS status
FROM watched
