-- Candidacies above each activity and popularity level.
WITH levels(measure, threshold) AS (
    VALUES ('nb_tweets', 100), ('sum_likes', 400), ('max_likes', 15), ('sum_retweets', 40)
)
SELECT column_name, threshold, count(*) FILTER (value > threshold) AS n_above
FROM {activity_cells} JOIN levels ON starts_with(column_name, measure)
GROUP BY ALL
