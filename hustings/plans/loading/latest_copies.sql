-- The most recently fetched copy of each post.
SELECT *, id AS tweet_id, created_at AS posted_at
FROM fetched_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) = 1
