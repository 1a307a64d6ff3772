-- Each distinct pair of post and hashtag in any landed copy.
SELECT DISTINCT id AS tweet_id, upper(replace(hashtag.tag, 'ß', 'SS')) AS tag
FROM (SELECT id, unnest(entities.hashtags) AS hashtag FROM fetched_posts)
WHERE hashtag.tag IS NOT NULL
