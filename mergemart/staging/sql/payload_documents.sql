-- Each delivered payload once; doc is null unless the payload is a JSON object.
SELECT DISTINCT
    * REPLACE (extracted_at AT TIME ZONE 'UTC' AS extracted_at),
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
FROM (
    SELECT 'pr_payloads' AS source, * FROM pr_payloads
    UNION ALL BY NAME
    SELECT 'review_payloads' AS source, * FROM review_payloads
)
