-- Whether each older file is usable, and what it holds.
SELECT
    file_name,
    CASE WHEN elements IS NULL THEN 'broken' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END
        AS status,
    len(elements) AS n_records,
    len(list_distinct([try_cast(regexp_extract(e ->> 'id', '^\d+$') AS BIGINT) FOR e IN elements]))
        AS n_posts,
    len([e FOR e IN elements IF (e ->> 'polarity') IS NOT NULL]) AS n_scored
FROM {legacy_arrays}
