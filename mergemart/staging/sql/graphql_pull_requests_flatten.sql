-- One flat record per PR listed in the GraphQL pages.
SELECT
    owner || '/' || repo AS repo_full_name,
    node.number AS pr_number,
    node.title AS title,
    CASE node.state WHEN 'OPEN' THEN 'open' WHEN 'CLOSED' THEN 'closed' WHEN 'MERGED' THEN 'closed'
        ELSE node.state END AS state,
    node.author.login AS author_login,
    node.base_ref_name AS base_branch,
    node.created_at AS created_at,
    node.merged_at AS merged_at,
    node.closed_at AS closed_at,
    node.reviews.total_count::BIGINT AS review_count,
    fetched_at AT TIME ZONE 'UTC' AS extracted_at
FROM (
    SELECT
        owner, repo, ingest_pos, extracted_at AS fetched_at,
        unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
    FROM graphql_pr_pages
)
WHERE node.number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY fetched_at DESC, ingest_pos, place) = 1
