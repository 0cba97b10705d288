-- Per readable payload, its strings and its integers by path.
SELECT d.*, v.strings, v.integers
FROM payload_documents d
LEFT JOIN (
    SELECT
        source,
        ingest_pos,
        map_from_entries(list((t.fullkey, t.atom ->> '$')) FILTER (t.type = 'VARCHAR')) AS strings,
        map_from_entries(
            list((t.fullkey, try_cast(t.atom ->> '$' AS BIGINT))) FILTER (regexp_full_match(t.atom ->> '$', '-?\d+'))
        ) AS integers
    FROM payload_documents, json_tree(doc) t
    GROUP BY source, ingest_pos
) v USING (source, ingest_pos)
WHERE doc IS NOT NULL
