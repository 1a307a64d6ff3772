-- The latest copy of every landed post whose author is null or on the roster.
WITH known AS (
    SELECT * FROM fetched_posts
    WHERE author_id IS NULL OR author_id IN (SELECT id_twitter FROM candidats)
),
chosen AS (WITH fetched_posts AS (SELECT * FROM known) SELECT * FROM {latest_copies})
SELECT flat.*, fetched_at FROM {post_columns} AS flat JOIN chosen USING (tweet_id)
