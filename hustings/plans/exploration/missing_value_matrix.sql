-- The null cells of the candidacies.
SELECT row_id AS candidacy_id, column_name, split
FROM (
    SELECT candidacy_id AS row_id, if(annee_election = 2022, 'test', 'train') AS split,
        COLUMNS(*) IS NULL
    FROM {candidacy_view}
)
UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (row_id, split))))
WHERE is_missing
