-- The record that counts for each post.
SELECT *
FROM {parsed_records}
WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY file_name, file_pos) = 1
