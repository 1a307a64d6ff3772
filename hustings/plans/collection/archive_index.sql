-- What each listed file's name says, and whether the file is current or empty.
SELECT
    file_name, account, period,
    account IS NOT NULL AND file_name[:-12] IN (
        SELECT concat(id_twitter, '__', username, '__', nom, '__', prenom) FROM candidats
    ) AS is_current,
    file_name NOT IN (SELECT file_name FROM posts) AS is_empty
FROM archive_files LEFT JOIN {archive_names} USING (file_name)
