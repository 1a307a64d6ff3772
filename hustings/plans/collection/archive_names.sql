-- Account and period of every file name, listed or not, that follows the archive's scheme.
SELECT file_name, try_cast(parts.account AS BIGINT) AS account, parts.period AS period
FROM (
    SELECT file_name,
        regexp_extract(file_name, '(?s)^(\d+)__.*__(\d{4})\.json$', ['account', 'period']) AS parts
    FROM (SELECT file_name FROM archive_files UNION SELECT file_name FROM posts)
)
WHERE try_cast(parts.account AS BIGINT) IS NOT NULL
