-- Landed posts per author and day.
SELECT author_id, created_at::DATE AS post_date, count(DISTINCT id) AS n_posts,
    min(created_at) AS first_post, max(created_at) AS last_post
FROM fetched_posts
WHERE author_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
