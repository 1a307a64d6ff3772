-- People, accounts and targets.
WITH targets AS (
    SELECT DISTINCT *, EXISTS (FROM candidats WHERE id_twitter = account) AS is_known
    FROM collection_targets
)
SELECT count(*) AS n_people, count(id_twitter) AS n_with_account,
    count(DISTINCT id_twitter) AS n_accounts,
    (SELECT count(*) FROM targets WHERE is_known) AS n_targets,
    (SELECT count(*) FROM targets WHERE NOT is_known) AS n_unknown_targets
FROM candidats
