-- Each distinct pair of post and hashtag.
SELECT DISTINCT tweet_id, unnest(tags) AS tag FROM {first_copies}
