-- Every hashtag's occurrences per year, and those of all hashtags, counted exactly.
SELECT post_year, tag, sum(count(*)) OVER (PARTITION BY post_year)::BIGINT AS n_total,
    count(*) AS occurrences
FROM (SELECT year(posted_at) AS post_year, unnest(tags) AS tag FROM {parsed_records})
WHERE post_year IS NOT NULL
GROUP BY post_year, tag
