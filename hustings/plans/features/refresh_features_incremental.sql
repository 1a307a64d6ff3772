-- A full extraction after the fetch. Fetched copies enter the archive ahead of every file.
WITH merged AS (
    SELECT * FROM posts
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (tweet_id, posted_at) REPLACE (
            id::VARCHAR AS id, strftime(created_at, '%Y-%m-%d %H:%M:%S+00:00') AS created_at
        ),
        '' AS file_name,
        -1 AS file_pos
    FROM {latest_copies}
),
earlier AS {post_aggregates},
later AS (WITH posts AS (SELECT * FROM merged) SELECT * FROM {post_aggregates})
SELECT later.*, later <> earlier AS changed
FROM later JOIN earlier USING (id_candidat, annee_election)
