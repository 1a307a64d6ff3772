-- Means by class and split, and the correlation with winning, of the 44 quantities.
SELECT
    column_name,
    avg(value) FILTER (split = 'train' AND label = 1) AS mean_won,
    avg(value) FILTER (split = 'train' AND label = 0) AS mean_lost,
    avg(value) FILTER (split = 'train' AND label IS NOT NULL) AS mean_train,
    avg(value) FILTER (split = 'test' AND label IS NOT NULL) AS mean_test,
    nullif(corr(value, label) FILTER (split = 'train'), 'NaN') AS label_correlation
FROM {numeric_inputs}
WHERE column_name
    NOT IN ('compte_twitter', 'sortant', 'dissident', 'parti_vainqueur_presidentielles')
GROUP BY column_name
