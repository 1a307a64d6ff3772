-- Targets that are lacking, and listed targets that are of no use.
WITH stood AS (
    SELECT id_twitter AS account, annee_election::VARCHAR AS period
    FROM {candidacy_view}
    WHERE id_twitter IS NOT NULL
),
needed AS (FROM stood SEMI JOIN collection_windows USING (period))
SELECT *, 'missing' AS problem FROM (FROM needed EXCEPT FROM collection_targets)
UNION ALL
SELECT *,
    CASE
        WHEN NOT EXISTS (FROM candidats WHERE id_twitter = account) THEN 'unknown_account'
        WHEN period NOT IN (SELECT period FROM collection_windows) THEN 'no_window'
        ELSE 'did_not_stand'
    END
FROM (FROM collection_targets EXCEPT FROM needed)
