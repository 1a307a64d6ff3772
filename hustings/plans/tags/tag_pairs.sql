-- Hashtags that share at least two posts.
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM {tag_uses})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM uses AS a JOIN uses AS b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
