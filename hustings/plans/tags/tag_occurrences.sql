-- Hashtags counted per archive file, over all records.
SELECT file_name, upper(replace(hashtag.tag, 'ß', 'SS')) AS tag, count(*) AS occurrences
FROM (SELECT file_name, unnest(entities.hashtags) AS hashtag FROM posts)
WHERE hashtag.tag IS NOT NULL
GROUP BY ALL
