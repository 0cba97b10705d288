-- Every rule that a raw PR record breaks.
SELECT ingest_pos, finding.rule AS rule, repo_full_name, pr_number, finding.bad_value AS bad_value
FROM (
    SELECT ingest_pos, r.repo_full_name, r.pr_number, unnest([
        {rule: 'pr_number_not_positive', bad_value: r.pr_number::VARCHAR, broken: r.pr_number <= 0},
        {rule: 'created_at_invalid', bad_value: r.created_at, broken: t.created_at IS NULL},
        {rule: 'merged_at_invalid', bad_value: r.merged_at, broken: r.merged_at IS NOT NULL AND t.merged_at IS NULL},
        {rule: 'merged_before_created', bad_value: r.merged_at, broken: t.merged_at < t.created_at},
        {rule: 'state_invalid', bad_value: r.state, broken: coalesce(r.state, '') NOT IN ('open', 'closed', 'merged')}
    ]) AS finding
    FROM raw_pull_requests r
    JOIN typed_pull_requests t USING (ingest_pos)
)
WHERE finding.broken
