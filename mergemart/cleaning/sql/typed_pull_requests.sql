-- Every raw PR record, with its times as UTC timestamps.
SELECT
    * EXCLUDE (created_at, updated_at, merged_at, closed_at, extracted_at),
    CASE WHEN regexp_full_match(COLUMNS('^(created|updated|merged|closed)_at$'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(COLUMNS('^(created|updated|merged|closed)_at$'), '%Y-%m-%dT%H:%M:%SZ') END,
    extracted_at AT TIME ZONE 'UTC' AS extracted_at
FROM raw_pull_requests
