-- Records and distinct posts, authors and hashtags per day, counted exactly.
SELECT posted_at::DATE AS post_date, count(*) AS n_records, count(DISTINCT id) AS n_posts,
    count(DISTINCT author_id) AS n_authors, len(list_distinct(flatten(list(tags)))) AS n_tags
FROM {parsed_records}
WHERE posted_at IS NOT NULL
GROUP BY post_date
