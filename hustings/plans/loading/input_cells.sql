-- Every checked value of the five inputs as text, with the row it stands in.
SELECT 'candidats' AS table_name, *
FROM (SELECT id::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM candidats)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_ref)))
UNION ALL
SELECT 'affiliation_elections', *
FROM (SELECT id::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM affiliation_elections)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_ref)))
UNION ALL
SELECT 'contexte_elections', *
FROM (SELECT annee::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM contexte_elections)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_ref)))
UNION ALL
SELECT 'denomination_partis', *
FROM (SELECT nom_annee_election AS row_ref, * FROM denomination_partis)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_ref)))
UNION ALL
SELECT 'posts', *
FROM (
    SELECT file_name || '#' || file_pos AS row_ref, id, created_at, reply_settings,
        author_id::VARCHAR AS author_id
    FROM posts
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_ref)))
UNION ALL
SELECT 'posts', file_name || '#' || file_pos, 'tag',
    upper(replace(unnest(entities.hashtags).tag, 'ß', 'SS'))
FROM posts
