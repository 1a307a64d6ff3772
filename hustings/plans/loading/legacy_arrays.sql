-- Each older file's array elements, null if its body is not one complete JSON array.
SELECT file_name, CASE WHEN json_type(parsed) = 'ARRAY' THEN parsed::JSON[] END AS elements
FROM (SELECT file_name, try_cast(body AS JSON) AS parsed FROM legacy_files)
