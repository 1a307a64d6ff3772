-- How many posts of one roster account mention another.
WITH accounts AS (SELECT DISTINCT id_twitter AS account FROM candidats)
SELECT author_id AS source, account AS target, count(DISTINCT tweet_id) AS weight
FROM (SELECT tweet_id, author_id, unnest(entities.mentions) AS mention FROM {first_copies})
JOIN accounts ON mention.id = account::VARCHAR
WHERE author_id <> account AND author_id IN (SELECT account FROM accounts)
GROUP BY ALL
