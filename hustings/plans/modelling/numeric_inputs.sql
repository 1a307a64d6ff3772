-- The 48 numeric model inputs, one row per cell.
SELECT * FROM (
    SELECT candidacy_id, split, label,
        COLUMNS(* EXCLUDE (candidacy_id, split, label, sexe, nom_derniere_election))::DOUBLE
    FROM {model_frame}
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (candidacy_id, split, label))))
