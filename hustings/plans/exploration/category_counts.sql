-- Candidacies per value of five columns.
SELECT column_name, coalesce(value, 'NaN') AS category, count(*) AS n_rows
FROM (SELECT COLUMNS(*)::VARCHAR FROM {candidacy_view})
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (sexe, compte_verifie, sortant, dissident, resultat_election)
)
GROUP BY ALL
