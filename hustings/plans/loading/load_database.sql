-- How many rows a load stores and refuses, per table.
WITH refused AS {quarantine_rows},
sizes(input, table_name, n_rows) AS (
    SELECT 'candidats', 'candidats', count(*) FROM candidats
    UNION ALL
    SELECT 'affiliation_elections', 'affiliation_elections', count(*) FROM affiliation_elections
    UNION ALL SELECT 'contexte_elections', 'contexte_elections', count(*) FROM contexte_elections
    UNION ALL SELECT 'denomination_partis', 'denomination_partis', count(*) FROM denomination_partis
    UNION ALL SELECT 'posts', 'tweets', count(*) FROM posts
),
uses AS (
    SELECT DISTINCT tweet_id, unnest(tags) AS tag
    FROM {first_copies}
    WHERE file_name || '#' || file_pos
        NOT IN (SELECT row_ref FROM refused WHERE table_name = 'posts')
)
SELECT sizes.table_name, n_rows - count(row_ref) AS rows_loaded, count(row_ref) AS rows_rejected
FROM sizes LEFT JOIN refused ON refused.table_name = sizes.input
GROUP BY sizes.table_name, n_rows
UNION ALL SELECT 'tags', count(DISTINCT tag), 0 FROM uses
UNION ALL SELECT 'tweets_tags', count(*), 0 FROM uses
