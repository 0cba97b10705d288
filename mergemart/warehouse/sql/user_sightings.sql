-- Every mention of a login, authors first.
SELECT * FROM (
    SELECT 1 AS turn, ingest_pos, author_login AS login, author_id AS user_id FROM raw_pull_requests
    UNION ALL
    SELECT 2, ingest_pos, reviewer_login, reviewer_id FROM raw_reviews
)
WHERE login IS NOT NULL
