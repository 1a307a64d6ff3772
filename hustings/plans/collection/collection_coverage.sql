-- How far the collection got for each candidacy.
WITH names AS {archive_names},
traces AS (
    SELECT candidacy_id, annee_election, id_twitter,
        (SELECT count(*) FROM posts JOIN names USING (file_name)
         WHERE account = id_twitter AND period = annee_election::VARCHAR) AS n_records,
        EXISTS (FROM archive_files JOIN names USING (file_name)
                WHERE account = id_twitter AND period = annee_election::VARCHAR) AS is_listed,
        EXISTS (FROM collection_targets
                WHERE account = id_twitter AND period = annee_election::VARCHAR) AS is_target
    FROM {candidacy_view}
)
SELECT candidacy_id, annee_election, n_records,
    CASE
        WHEN id_twitter IS NULL THEN 'no_account'
        WHEN n_records > 0 THEN 'collected'
        WHEN is_listed THEN 'no_posts'
        WHEN is_target THEN 'pending'
        ELSE 'not_targeted'
    END AS status
FROM traces
