-- The elections, with their poll day as a date.
SELECT * REPLACE (
    try_strptime(regexp_extract(date_premier_tour, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
        AS date_premier_tour
)
FROM contexte_elections
