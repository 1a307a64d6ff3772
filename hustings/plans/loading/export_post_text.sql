-- Each post's time and text as they read back from a comma-separated export.
SELECT nullif(created_at, '') AS "Time", nullif(text, '') AS "Text" FROM {first_copies}
