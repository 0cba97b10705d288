-- Every raw review record, with its times as UTC timestamps.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ') END AS submitted_at,
    extracted_at AT TIME ZONE 'UTC' AS extracted_at
)
FROM raw_reviews
