-- The newest record of each review.
SELECT *
FROM typed_reviews
QUALIFY row_number() OVER (PARTITION BY github_review_id ORDER BY extracted_at DESC, ingest_pos) = 1
