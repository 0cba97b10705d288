-- One flat record per review in each PR's latest successful listing.
WITH latest AS (
    SELECT DISTINCT * FROM graphql_review_pages WHERE nodes IS NOT NULL
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY owner, repo, pr_number)
)
SELECT
    ingest_pos,
    place::INTEGER AS node_no,
    owner || '/' || repo AS repo_full_name,
    pr_number,
    node.author.login AS reviewer_login,
    node.state AS state,
    node.submitted_at AS submitted_at
FROM (SELECT *, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place FROM latest)
WHERE node IS NOT NULL
