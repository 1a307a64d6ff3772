-- The rows that each trial of the backtest learns from and is scored on.
SELECT annee_election AS test_year, unnest(['all', 'no_posts']) AS feature_set,
    (sum(count(*)) OVER (ORDER BY annee_election) - count(*))::BIGINT AS n_train,
    count(*) AS n_rows, count(*) FILTER (resultat_election) AS n_won
FROM {candidacy_view}
WHERE resultat_election IS NOT NULL
GROUP BY annee_election
QUALIFY n_train > 0
