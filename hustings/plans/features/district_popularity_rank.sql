-- The rivals of each district ranked by campaign likes.
WITH rivals AS (
    SELECT candidacy_id, f.annee_election, code_circonscription,
        sum_likes_reserve_period AS likes, f.resultat_election
    FROM {extract_feature_table} AS f JOIN affiliation_elections AS a ON a.id = candidacy_id
    WHERE code_circonscription <> ''
)
SELECT candidacy_id, annee_election, code_circonscription, likes,
    rank() OVER (race ORDER BY likes DESC)::INTEGER AS likes_rank,
    likes / nullif(sum(likes) OVER race, 0) AS likes_share,
    resultat_election
FROM rivals
WINDOW race AS (PARTITION BY annee_election, code_circonscription)
