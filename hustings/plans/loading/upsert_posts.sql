-- The post table after a fetch, with what happened to each row.
WITH stored AS {flatten_posts}, fetched AS {flat_fetched_posts},
changed AS (SELECT * FROM fetched EXCEPT SELECT * FROM stored)
SELECT *, if(tweet_id IN (SELECT tweet_id FROM stored), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE tweet_id NOT IN (SELECT tweet_id FROM changed)
