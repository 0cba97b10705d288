-- Every rule that a raw review record breaks.
SELECT ingest_pos, finding.rule AS rule, github_review_id, finding.bad_value AS bad_value
FROM (
    SELECT ingest_pos, r.github_review_id, unnest([
        {rule: 'pr_number_not_positive', bad_value: r.pr_number::VARCHAR, broken: r.pr_number <= 0},
        {rule: 'submitted_at_invalid', bad_value: r.submitted_at, broken: t.submitted_at IS NULL},
        {
            rule: 'state_invalid',
            bad_value: r.state,
            broken: coalesce(r.state, '') NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED')
        },
        {rule: 'reviewer_missing', bad_value: r.reviewer_login, broken: r.reviewer_login IS NULL}
    ]) AS finding
    FROM raw_reviews r
    JOIN typed_reviews t USING (ingest_pos)
)
WHERE finding.broken
