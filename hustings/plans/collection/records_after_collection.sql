-- One record per post: the collected one if there is one, else the archive's first.
WITH collected AS (
    SELECT
        * REPLACE (
            id::VARCHAR AS id, strftime(created_at, '%Y-%m-%d %H:%M:%S+00:00') AS created_at
        ),
        'collected' AS file_name,
        tweet_id AS file_pos
    FROM {latest_copies}
    WHERE tweet_id IN (SELECT tweet_id FROM {collect_posts} WHERE origin <> 'stored')
)
SELECT * EXCLUDE (tweet_id, posted_at) FROM collected
UNION ALL BY NAME
SELECT * EXCLUDE (tweet_id, posted_at, tags)
FROM {first_copies} ANTI JOIN collected USING (tweet_id)
