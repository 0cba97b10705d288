-- Test and production files per tracked repository and day.
WITH entries AS (
    SELECT f.*, s.patterns
    FROM repo_files f
    JOIN tracking_settings s ON s.repo_full_name = f.repo_full_name AND s.default_branch = f.branch
    WHERE s.track_test_files
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY f.repo_full_name, snapshot_date)
), counted AS (
    SELECT
        repo_full_name,
        strftime(snapshot_date, '%Y%m%d')::INTEGER AS date_key,
        count(DISTINCT path) FILTER (entry_type = 'blob') AS files,
        count(DISTINCT path) FILTER (
            entry_type = 'blob' AND regexp_full_match(
                CASE WHEN contains(pattern, '/') THEN path ELSE split_part(path, '/', -1) END,
                replace(replace(replace(regexp_escape(pattern), '\*\*\/', '([^/]*/)*'), '\*', '[^/]*'), '\?', '[^/]')
            )
        ) AS tests
    FROM (SELECT *, unnest(patterns) AS pattern FROM entries)
    GROUP BY ALL
)
SELECT
    repo_full_name,
    date_key,
    tests AS test_file_count,
    files - tests AS production_file_count,
    ((20000 * tests + files) // nullif(2 * files, 0) * 0.0001)::DECIMAL(6, 4) AS test_coverage_ratio
FROM counted
