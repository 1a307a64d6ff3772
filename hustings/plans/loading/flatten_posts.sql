-- The archive as a flat table with one row per post.
WITH chosen AS {first_copies}
SELECT * FROM {post_columns}
