-- Every candidate with their posts and those posts' hashtags.
SELECT c.id AS id_candidat, p.tweet_id, p.publication_date, t.tag
FROM candidats AS c
LEFT JOIN {flatten_posts} AS p ON p.author_id = c.id_twitter
LEFT JOIN {tag_uses} AS t ON t.tweet_id = p.tweet_id
