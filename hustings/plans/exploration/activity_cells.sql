-- The values of the 15 activity and popularity columns, one row per cell.
SELECT column_name, value
FROM (
    SELECT COLUMNS('^nb_tweets_|^(sum_likes|max_likes|sum_retweets)_.*(period|week)$')::BIGINT
    FROM {extract_feature_table}
)
UNPIVOT (value FOR column_name IN (COLUMNS(*)))
