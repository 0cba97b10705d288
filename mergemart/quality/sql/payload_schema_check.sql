-- The top-level fields of all payloads by type, against the declared ones.
WITH declared(source, expected, fields) AS (
    VALUES
        ('pr_payloads', 'number', ['id', 'number', 'commits', 'comments', 'review_comments']),
        ('pr_payloads', 'boolean', ['draft']),
        ('pr_payloads', 'object', ['user', 'base', 'head']),
        ('pr_payloads', 'string', ['state', 'title', 'created_at', 'updated_at', 'merged_at', 'closed_at']),
        ('review_payloads', 'number', ['id']),
        ('review_payloads', 'object', ['user']),
        ('review_payloads', 'string', ['state', 'body', 'submitted_at', 'commit_id', 'html_url'])
), found AS (
    SELECT
        source, extracted_at, m.key AS field,
        CASE
            WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(m.type)
            ELSE 'number'
        END AS json_type
    FROM payload_documents, json_each(doc) m
    UNION ALL
    SELECT source, extracted_at, '$', 'unreadable' FROM payload_documents WHERE doc IS NULL
)
SELECT
    source, field, json_type,
    CASE
        WHEN json_type = 'unreadable' THEN 'unreadable'
        WHEN expected IS NULL THEN 'unknown_field'
        WHEN json_type IN (expected, 'null') THEN 'ok'
        ELSE 'wrong_type'
    END AS status,
    count(*) AS payload_count,
    min(extracted_at) AS first_seen,
    max(extracted_at) AS last_seen
FROM found
LEFT JOIN (SELECT source, expected, unnest(fields) AS field FROM declared) USING (source, field)
GROUP BY ALL
