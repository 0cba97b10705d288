-- The payloads staged and quarantined per source and day.
SELECT source, extract_date, count(id) AS staged_rows, count(*) - count(id) AS quarantined_rows,
    count(DISTINCT id) AS distinct_ids
FROM (
    SELECT
        source,
        d.extracted_at::DATE AS extract_date,
        CASE WHEN source = 'review_payloads' OR integers['$.number'] IS NOT NULL THEN integers['$.id'] END AS id
    FROM payload_documents d
    LEFT JOIN payload_values USING (source, ingest_pos)
)
GROUP BY ALL
