-- How many clean PRs and reviews break each rule.
WITH pr_tests AS (
    SELECT
        pr_number <= 0 AS pr_number_not_positive,
        created_at IS NULL AS created_at_missing,
        merged_at < created_at AS merged_before_created,
        cycle_time_hours < 0 AS cycle_time_negative,
        coalesce(state, '') NOT IN ('open', 'closed', 'merged') AS state_invalid,
        pr_number_not_positive OR created_at_missing OR merged_before_created OR state_invalid AS "any"
    FROM pr_clean
), review_tests AS (
    SELECT
        pr_number <= 0 AS pr_number_not_positive,
        submitted_at IS NULL AS submitted_at_missing,
        coalesce(review_state, '') NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED') AS state_invalid,
        reviewer_login IS NULL AS reviewer_missing,
        response_time_hours < 0 AS response_time_negative,
        pr_number_not_positive OR submitted_at_missing OR state_invalid OR reviewer_missing
            OR response_time_negative AS "any"
    FROM review_clean
)
SELECT 'pr_clean' AS source, rule, checked, failed
FROM (SELECT count(*) AS checked, count(CASE WHEN COLUMNS(*) THEN 1 END) FROM pr_tests)
UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
UNION ALL
SELECT 'review_clean', rule, checked, failed
FROM (SELECT count(*) AS checked, count(CASE WHEN COLUMNS(*) THEN 1 END) FROM review_tests)
UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
