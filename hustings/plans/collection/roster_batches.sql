-- Account holders in batches of a thousand.
SELECT id AS id_candidat, id_twitter, row_number() OVER (ORDER BY id) AS position,
    ceil(row_number() OVER (ORDER BY id) / 1000)::BIGINT AS batch
FROM candidats
WHERE id_twitter IS NOT NULL
