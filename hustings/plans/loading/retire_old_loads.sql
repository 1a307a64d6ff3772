-- How the seven tables differ between a load of the archive and one after a collection run.
WITH merged AS {records_after_collection},
loaded AS (
    SELECT 'before' AS side, * EXCLUDE (tweet_id, posted_at, tags)
    FROM {first_copies}
    WHERE file_name || '#' || file_pos
        NOT IN (SELECT row_ref FROM {quarantine_rows} WHERE table_name = 'posts')
    UNION ALL BY NAME
    SELECT 'after' AS side, *
    FROM merged
    WHERE file_name || '#' || file_pos NOT IN (
        WITH posts AS (FROM merged) SELECT row_ref FROM {quarantine_rows} WHERE table_name = 'posts'
    )
),
parsed AS (WITH posts AS (FROM loaded) FROM {parsed_records}),
uses AS (SELECT DISTINCT side, tweet_id, unnest(tags) AS tag FROM parsed),
stored(table_name, side, key, content) AS (
    SELECT 'tweets', side, tweet_id::VARCHAR,
        to_json(row(
            author_id, posted_at::DATE, public_metrics.like_count, public_metrics.reply_count,
            public_metrics.retweet_count, public_metrics.quote_count, reply_settings,
            possibly_sensitive, text
        ))::VARCHAR
    FROM parsed
    UNION SELECT 'tags', side, tag, '' FROM uses
    UNION SELECT 'tweets_tags', side, tweet_id || ' ' || tag, '' FROM uses
),
matched AS (
    SELECT table_name, max(content) FILTER (side = 'before') AS old,
        max(content) FILTER (side = 'after') AS new
    FROM stored
    GROUP BY table_name, key
)
-- A collection run leaves the four lists as they are.
SELECT table_name,
    if(count(matched.table_name) = 0, rows_loaded, count(old)) AS rows_before,
    if(count(matched.table_name) = 0, rows_loaded, count(new)) AS rows_after,
    count(new) FILTER (old IS NULL) AS n_added,
    count(old) FILTER (new IS NULL) AS n_removed,
    count(*) FILTER (old <> new) AS n_changed
FROM {load_database} LEFT JOIN matched USING (table_name)
GROUP BY table_name, rows_loaded
