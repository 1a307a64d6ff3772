-- Account holders whom no target names.
SELECT id AS id_candidat, id_twitter, username, prenom, nom
FROM {read_candidates}
WHERE id_twitter IS NOT NULL AND id_twitter NOT IN (SELECT account FROM collection_targets)
