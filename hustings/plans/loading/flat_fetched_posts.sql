-- The fetched posts as a flat table with one row per post.
WITH chosen AS {latest_copies}
SELECT * FROM {post_columns}
