-- Values that are written but cannot be read.
WITH readings AS (
    SELECT 'candidats' AS table_name, id::VARCHAR AS row_ref,
        unnest(['date_naissance', 'date_creation_compte', 'compte_verifie']) AS column_name,
        unnest([date_naissance IS NULL, date_creation_compte IS NULL, compte_verifie IS NULL])
            AS is_null
    FROM {read_candidates}
    UNION ALL
    SELECT 'affiliation_elections', id::VARCHAR,
        unnest(['code_departement', 'sortant', 'dissident', 'resultat_election']),
        unnest([
            code_departement IS NULL, sortant IS NULL, dissident IS NULL, resultat_election IS NULL
        ])
    FROM {read_candidacies}
    UNION ALL
    SELECT 'contexte_elections', annee::VARCHAR, 'date_premier_tour', date_premier_tour IS NULL
    FROM {typed_elections}
    UNION ALL
    SELECT 'posts', file_name || '#' || file_pos,
        unnest(['id', 'created_at']), unnest([tweet_id IS NULL, posted_at IS NULL])
    FROM {parsed_records}
)
SELECT table_name, row_ref, column_name, value AS bad_value
FROM readings JOIN {input_cells} USING (table_name, row_ref, column_name)
WHERE is_null AND value <> ''
